-- The features of each delivered run at its latest week.
WITH panel AS $latest_weeks
SELECT
    productkey, catedition, weeks_out, len(weeks_history)::INTEGER AS n_weeks, range_out_weekly,
    start_runtime, n_missing_runtimes, first_product_range_out, n_product_out_flips,
    last_product_out_flip_time, weeks_since_last_product_out_flip, rate_product_out_flips,
    cv_forecasted_remaining_sales, cv_actual_completed_sales, cumsum_actual_completed_sales,
    expected_total_sales, ratio_log_forecast_log_cumsum_average_completed,
    proportion_expected_completed
FROM $weekly_features
QUALIFY weeks_out = min(weeks_out) OVER (PARTITION BY productkey, catedition)
