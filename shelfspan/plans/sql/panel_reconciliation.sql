-- The fate of every raw row, counted by catalogue.
WITH raw AS (
    SELECT
        productkey::VARCHAR AS product_group,
        catedition::VARCHAR AS catalogue_group,
        abs(weeksout) AS weeks_out,
        productkey IN (SELECT productkey FROM product_details) AS known,
        row_number() OVER (PARTITION BY productkey, catedition, abs(weeksout)) AS nth
    FROM catalogue_weeks
),
fates AS (
    SELECT
        coalesce(catalogue_group, 'unknown') AS catalogue_group,
        CASE
            WHEN product_group IS NULL OR catalogue_group IS NULL OR weeks_out IS NULL
                THEN 'null_key'
            WHEN NOT known THEN 'orphan'
            WHEN cleaned.domestic IS NULL THEN 'conflicting'
            WHEN nth > 1 THEN 'copy'
            WHEN features.domestic IS NULL THEN 'invalid'
            ELSE 'kept'
        END AS fate
    FROM raw
    LEFT JOIN $clean_panel AS cleaned USING (product_group, catalogue_group, weeks_out)
    LEFT JOIN $feature_table AS features USING (product_group, catalogue_group, weeks_out)
)
SELECT
    catalogue_group,
    count(*) AS n_raw,
    count(*) FILTER (fate = 'null_key') AS n_null_key,
    count(*) FILTER (fate = 'orphan') AS n_orphan,
    count(*) FILTER (fate = 'conflicting') AS n_conflicting,
    count(*) FILTER (fate = 'copy') AS n_copies,
    count(*) FILTER (fate = 'invalid') AS n_invalid,
    count(*) FILTER (fate = 'kept') AS n_kept
FROM fates
GROUP BY ALL
