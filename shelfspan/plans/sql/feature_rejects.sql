-- The feature rows that hold a null, with the columns in which they do.
WITH panel AS $clean_panel,
nulls AS (
    SELECT
        product_group, catalogue_group, weeks_out,
        COLUMNS(* EXCLUDE (product_group, catalogue_group, weeks_out)) IS NULL
    FROM $unvalidated_features
)
SELECT
    product_group, catalogue_group, weeks_out,
    count(*)::INTEGER AS n_bad_columns,
    string_agg(name, ',' ORDER BY name) AS bad_columns
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (product_group, catalogue_group, weeks_out)))
WHERE value
GROUP BY ALL
