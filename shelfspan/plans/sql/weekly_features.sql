-- Every feature of each row of `panel`, worked out from the lists of its run's values so far.
WITH parts AS (
    SELECT
        *,
        forecasted_remaining_sales_weekly AS f,
        actual_completed_sales_weekly AS a,
        [CASE WHEN x > -1 THEN ln(1 + x) END FOR x IN forecast_history] AS log_f,
        [CASE WHEN x > -1 THEN ln(1 + x) END FOR x IN actual_history] AS log_a,
        [
            j FOR j IN range(2, len(weeks_history) + 1)
            IF range_out_history[j] <> range_out_history[j - 1]
        ] AS flips,
        [
            j FOR j IN range(2, len(weeks_history) + 1)
            IF weeks_history[j - 1] - weeks_history[j] > 1
        ] AS gaps
    FROM $weekly_histories
)
SELECT
    *,
    log_f[-1] AS log_forecasted_remaining_sales_weekly,
    log_a[-1] AS log_actual_completed_sales_weekly,
    log_f[-1] - log_a[-1] AS log_estimated_growth_sales_weekly,
    coalesce(a - actual_history[-2], 0) AS change_actual_completed_sales_weekly,
    coalesce(f - forecast_history[-2], 0) AS change_forecasted_remaining_sales_weekly,
    coalesce((log_f[-1] - log_a[-1]) - (log_f[-2] - log_a[-2]), 0)
        AS log_change_estimated_growth_sales_weekly,
    weeks_history[1] AS start_runtime,
    start_runtime - weeks_out + 1 AS weeks_in,
    weeks_in = 1 AS first_week,
    len(gaps)::INTEGER AS n_missing_runtimes,
    range_out_history[1] AS first_product_range_out,
    len(flips)::INTEGER AS n_product_out_flips,
    coalesce(start_runtime - (flips[1] - 2), start_runtime)::INTEGER AS last_product_out_flip_time,
    abs(weeks_out - last_product_out_flip_time) AS weeks_since_last_product_out_flip,
    len(flips) / weeks_in AS rate_product_out_flips,
    weeks_history[coalesce(flips[-1], 1)] AS status_since_week,
    list_stddev_samp(forecast_history) AS std_forecasted_remaining_sales,
    list_stddev_samp(actual_history) AS std_actual_completed_sales,
    CASE WHEN list_avg(forecast_history) > 0
        THEN least(coalesce(std_forecasted_remaining_sales, 0) / list_avg(forecast_history), 10)
        ELSE 0 END AS cv_forecasted_remaining_sales,
    CASE WHEN list_avg(actual_history) > 0
        THEN least(coalesce(std_actual_completed_sales, 0) / list_avg(actual_history), 10)
        ELSE 0 END AS cv_actual_completed_sales,
    coalesce(list_sum(actual_history), 0) AS cumsum_actual_completed_sales,
    cumsum_actual_completed_sales + f AS expected_total_sales,
    CASE WHEN cumsum_actual_completed_sales > -1
        THEN log_f[-1] - ln(1 + cumsum_actual_completed_sales) / weeks_in
        END AS ratio_log_forecast_log_cumsum_average_completed,
    cumsum_actual_completed_sales / nullif(expected_total_sales, 0) AS proportion_expected_completed
FROM parts
