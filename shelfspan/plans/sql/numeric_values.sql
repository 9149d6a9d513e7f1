-- One row for each numeric value in `features`.
SELECT * FROM (SELECT *, weeks_out AS week_key FROM features)
UNPIVOT (value FOR feature IN (
    weeks_out, price, forecasted_remaining_sales_weekly, actual_completed_sales_weekly,
    log_estimated_growth_sales_weekly, change_actual_completed_sales_weekly,
    change_forecasted_remaining_sales_weekly, log_change_estimated_growth_sales_weekly,
    catalogue_count, n_product_out_flips, last_product_out_flip_time,
    weeks_since_last_product_out_flip, rate_product_out_flips, start_runtime, n_missing_runtimes,
    cv_forecasted_remaining_sales, cv_actual_completed_sales, cumsum_actual_completed_sales,
    expected_total_sales, ratio_log_forecast_log_cumsum_average_completed,
    proportion_expected_completed
))
