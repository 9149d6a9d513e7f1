-- The cohort report of the restored train rows, and label rates by encoded level.
WITH cohort AS MATERIALIZED (
    SELECT
        restored.*,
        domestic_bool = 1 AS domestic,
        seasonal_bool = 1 AS seasonal,
        range_out_weekly_bool = 1 AS range_out_weekly,
        discontinued_target_bool = 1 AS discontinued_target,
        indicators
    FROM $undo_scaling AS restored
    JOIN $training_tables USING (product_group, catalogue_group, week_key)
    WHERE restored.split = 'train' AND restored.catalogue_count = 0 AND restored.weeks_out = 1
),
by_level AS (
    SELECT
        'rate_by_' || name AS section,
        coalesce(nullif(regexp_extract(indicators, name || '_is_([^,]*)', 1), ''), 'other_unknown')
            AS group_value,
        discontinued_target::INTEGER AS value
    FROM cohort, unnest(['supplier', 'broad_category', 'specific_category']) AS names (name)
    WHERE n_product_out_flips = 1
)
SELECT * REPLACE (group_value::VARCHAR AS group_value) FROM $cohort_figures
UNION ALL BY NAME
SELECT
    section, group_value,
    count(*) AS n_rows, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM by_level
GROUP BY ALL
