-- Sales so far against the forecast.
SELECT
    product_group, catalogue_group, weeks_out,
    cumsum_actual_completed_sales, expected_total_sales,
    ratio_log_forecast_log_cumsum_average_completed, proportion_expected_completed
FROM $history_features
