-- The distinct accepted weekly lines.
SELECT * EXCLUDE (file_id), count(*) AS n_copies, min(file_id) AS first_file_id
FROM $ingest_week_csv
GROUP BY ALL
