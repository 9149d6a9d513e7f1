-- Price times demand.
SELECT
    product_group, catalogue_group, weeks_out,
    price * forecasted_remaining_sales_weekly AS forecasted_remaining_revenue_weekly,
    price * actual_completed_sales_weekly AS actual_completed_revenue_weekly
FROM $clean_panel
