-- The lines that are not accepted.
SELECT table_name, file_id, verdict AS reason, line
FROM (
    SELECT 'product_files' AS table_name, * FROM $product_lines
    UNION ALL
    SELECT 'week_files', * FROM $week_lines
)
WHERE verdict <> 'accepted'
