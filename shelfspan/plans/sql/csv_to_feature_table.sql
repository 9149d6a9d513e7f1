-- The feature table of the accepted lines.
WITH product_details AS MATERIALIZED $ingest_product_csv,
catalogue_weeks AS MATERIALIZED $ingest_week_csv
SELECT * FROM $feature_table
