-- The defects in each column of the raw tables.
SELECT 'product_details' AS table_name, *
FROM (WITH checked AS (FROM product_details) FROM $column_defects)
UNION ALL
SELECT 'catalogue_weeks' AS table_name, *
FROM (WITH checked AS (FROM catalogue_weeks) FROM $column_defects)
UNION ALL
SELECT 'week_feed' AS table_name, *
FROM (WITH checked AS (FROM week_feed) FROM $column_defects)
