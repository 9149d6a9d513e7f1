-- The latest version of each week, with the number of its versions.
SELECT
    productkey, catedition, weeks_out, record_id, received_at, status,
    price AS salepriceincvat,
    forecasted_remaining_sales_weekly AS forecastperweek,
    actual_completed_sales_weekly AS actualsperweek,
    n_versions,
    first_received_at
FROM $latest_weeks
JOIN (
    SELECT
        productkey, catedition, abs(weeksout)::INTEGER AS weeks_out,
        count(DISTINCT record_id) AS n_versions,
        min(received_at) AS first_received_at
    FROM week_feed
    GROUP BY ALL
) USING (productkey, catedition, weeks_out)
