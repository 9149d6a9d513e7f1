-- Forecast volatility by week, origin and seasonality.
SELECT
    weeks_out, domestic, seasonal,
    count(*) AS n_rows,
    avg(cv_forecasted_remaining_sales) AS mean_cv,
    stddev_samp(cv_forecasted_remaining_sales) AS std_cv,
    max(cv_forecasted_remaining_sales) AS max_cv
FROM $history_features
WHERE seasonal IS NOT NULL
GROUP BY ALL
