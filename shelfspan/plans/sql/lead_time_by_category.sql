-- The week of the only change of status, by level.
WITH runs AS (
    SELECT
        status_since_week AS week, supplier, specific_category, broad_category,
        domestic::VARCHAR AS domestic
    FROM $history_features
    WHERE weeks_out = 1 AND n_product_out_flips = 1
)
SELECT
    column_name,
    coalesce(level, 'other_unknown') AS level,
    count(*) AS n_runs,
    min(week) AS min_week,
    max(week) AS max_week,
    avg(week) AS mean_week,
    median(week::DOUBLE) AS median_week
FROM runs UNPIVOT INCLUDE NULLS (
    level FOR column_name IN (supplier, specific_category, broad_category, domestic)
)
GROUP BY ALL
