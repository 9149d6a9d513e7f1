-- One row for each value in `checked`, with the check that it fails, if any.
UNPIVOT (
    SELECT
        row_number() OVER () AS row_id,
        CASE
            WHEN COLUMNS(*) IS NULL THEN 'missing'
            WHEN typeof(COLUMNS(*)) <> 'DOUBLE' THEN ''
            WHEN COLUMNS(*)::VARCHAR LIKE '%inf' THEN 'infinite'
            WHEN COLUMNS(*)::VARCHAR LIKE '%nan' THEN 'not_a_number'
            ELSE ''
        END
    FROM checked
) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE defect
