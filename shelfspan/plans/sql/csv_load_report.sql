-- The lines of each file, counted by what becomes of them.
SELECT
    table_name,
    file_id,
    count(verdict) AS n_lines,
    count(*) FILTER (verdict = 'missing_column') AS n_missing_column,
    count(*) FILTER (verdict = 'wrong_field_count') AS n_wrong_field_count,
    count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
    count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM (
    SELECT 'product_files' AS table_name, file_id, verdict
    FROM product_files LEFT JOIN $product_lines USING (file_id)
    UNION ALL
    SELECT 'week_files', file_id, verdict
    FROM week_files LEFT JOIN $week_lines USING (file_id)
)
GROUP BY ALL
