-- The latest weeks of the products that have exactly one version.
WITH products AS (FROM $clean_products QUALIFY count(*) OVER (PARTITION BY productkey) = 1)
SELECT
    product_group, catalogue_group, weeks_out, supplier, specific_category, broad_category,
    domestic, seasonal, price, range_out_weekly, forecasted_remaining_sales_weekly,
    actual_completed_sales_weekly
FROM $latest_weeks JOIN products USING (productkey)
