-- Boxes and rates for the rows of `cohort`.
WITH measured (section, group_value, value) AS (
    SELECT 'growth_by_label', discontinued_target, log_estimated_growth_sales_weekly FROM cohort
    UNION ALL
    SELECT 'volatility_by_domestic', domestic, cv_forecasted_remaining_sales FROM cohort
    UNION ALL
    SELECT 'volatility_by_seasonal', seasonal, cv_forecasted_remaining_sales FROM cohort
),
labels (section, group_value, value) AS (
    SELECT 'rate_by_status', range_out_weekly, discontinued_target::INTEGER FROM cohort
    UNION ALL
    SELECT 'easy_rate_by_status', range_out_weekly, discontinued_target::INTEGER FROM cohort
    WHERE n_product_out_flips = 0 AND range_out_weekly = discontinued_target
)
SELECT * FROM $box_figures
UNION ALL BY NAME
SELECT
    section, group_value,
    count(*) AS n_rows, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM labels
GROUP BY ALL
