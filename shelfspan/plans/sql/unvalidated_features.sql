-- The 32 columns of the feature table, for every row of `panel`.
SELECT
    product_group, catalogue_group, weeks_out, supplier, specific_category, broad_category,
    domestic, seasonal, price, range_out_weekly, forecasted_remaining_sales_weekly,
    actual_completed_sales_weekly, discontinued_target, log_estimated_growth_sales_weekly,
    change_actual_completed_sales_weekly, change_forecasted_remaining_sales_weekly,
    log_change_estimated_growth_sales_weekly, catalogue_count, first_product_range_out,
    n_product_out_flips, last_product_out_flip_time, weeks_since_last_product_out_flip,
    rate_product_out_flips, start_runtime, n_missing_runtimes, first_week,
    cv_forecasted_remaining_sales, cv_actual_completed_sales, cumsum_actual_completed_sales,
    expected_total_sales, ratio_log_forecast_log_cumsum_average_completed,
    proportion_expected_completed
FROM $weekly_features
