-- The raw rows whose key is not in the clean panel.
WITH products AS (SELECT productkey, count(*) AS n_versions FROM $clean_products GROUP BY ALL)
SELECT
    raw.*,
    CASE
        WHEN productkey IS NULL OR catedition IS NULL OR weeksout IS NULL THEN 'null_key'
        WHEN n_versions IS NULL THEN 'unknown_product'
        WHEN n_versions > 1 THEN 'conflicting_product'
        ELSE 'conflicting_week'
    END AS reason
FROM catalogue_weeks AS raw
LEFT JOIN products USING (productkey)
ANTI JOIN $clean_panel
    ON product_group = productkey::VARCHAR
    AND catalogue_group = catedition::VARCHAR
    AND weeks_out = abs(weeksout)
