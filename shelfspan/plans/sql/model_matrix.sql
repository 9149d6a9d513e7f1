-- The train split, with its inputs in one list that is ordered by name.
WITH train AS (
    SELECT
        product_group || '_' || catalogue_group AS product_catalogue_group,
        discontinued_target_bool AS label,
        * EXCLUDE (product_group, catalogue_group, split, discontinued_target_bool)
    FROM $training_tables
    WHERE split = 'train'
),
names AS (SELECT column_name || '_is_' || unnest(values_to_keep) AS name FROM $fit_categories),
inputs AS (
    SELECT product_catalogue_group, week_key, label, name, value
    FROM (
        UNPIVOT train ON COLUMNS(* EXCLUDE (product_catalogue_group, week_key, label, indicators))
    )
    UNION ALL
    SELECT
        product_catalogue_group, week_key, label, name,
        list_contains(string_split(indicators, ','), name)::DOUBLE
    FROM (SELECT *, unnest((SELECT list(name) FROM names)) AS name FROM train)
)
SELECT product_catalogue_group, week_key, label, list(value ORDER BY name) AS features
FROM inputs
GROUP BY ALL
