-- The history joined to its products, without the keys that have several versions.
WITH weeks AS (FROM catalogue_weeks),
versions AS (
    SELECT DISTINCT
        product_group, catalogue_group, weeks_out, supplier, specific_category, broad_category,
        domestic, seasonal, price, range_out_weekly, forecasted_remaining_sales_weekly,
        actual_completed_sales_weekly, discontinuedtf AS discontinued_target
    FROM $clean_weeks JOIN $clean_products USING (productkey)
)
SELECT * FROM versions
QUALIFY count(*) OVER (PARTITION BY product_group, catalogue_group, weeks_out) = 1
