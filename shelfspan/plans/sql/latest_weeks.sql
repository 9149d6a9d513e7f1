-- The latest version of each delivered week, cleaned.
WITH weeks AS (FROM week_feed)
SELECT * FROM $clean_weeks
QUALIFY row_number() OVER (
    PARTITION BY productkey, catedition, weeks_out ORDER BY received_at DESC, record_id DESC
) = 1
