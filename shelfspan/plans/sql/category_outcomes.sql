-- Outcomes of the lead-time cases by level.
WITH features AS (
    FROM $history_features
    WHERE catalogue_count = 0 AND weeks_out = 1 AND n_product_out_flips = 1
        AND discontinued_target IS NOT NULL
)
SELECT
    column_name,
    coalesce(level, 'other_unknown') AS level,
    count(*) AS n_runs,
    count(*) FILTER (discontinued_target) AS n_discontinued,
    avg(discontinued_target::INTEGER) AS discontinued_rate
FROM $level_values
GROUP BY ALL
