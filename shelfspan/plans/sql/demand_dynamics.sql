-- Log demand, growth and their changes.
SELECT
    product_group, catalogue_group, weeks_out,
    log_forecasted_remaining_sales_weekly,
    log_actual_completed_sales_weekly,
    log_estimated_growth_sales_weekly,
    change_actual_completed_sales_weekly,
    change_forecasted_remaining_sales_weekly,
    log_change_estimated_growth_sales_weekly
FROM $history_features
