-- The four checks on the inputs, the panel and the feature table.
SELECT 'product_details' AS table_name, *
FROM (WITH checked AS (FROM product_details) FROM $table_checks)
UNION ALL
SELECT 'catalogue_weeks' AS table_name, *
FROM (WITH checked AS (FROM catalogue_weeks) FROM $table_checks)
UNION ALL
SELECT 'clean_panel' AS table_name, *
FROM (WITH checked AS $clean_panel FROM $table_checks)
UNION ALL
SELECT 'feature_table' AS table_name, *
FROM (WITH checked AS $feature_table FROM $table_checks)
