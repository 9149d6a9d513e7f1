-- The four checks on `checked`.
WITH results AS (
    SELECT
        turn,
        check_name,
        count(DISTINCT row_id) AS n_bad_rows,
        coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name), '') AS bad_columns
    FROM (VALUES (1, 'empty'), (2, 'missing'), (3, 'infinite'), (4, 'not_a_number'))
        AS checks (turn, check_name)
    LEFT JOIN $value_defects ON defect = check_name
    GROUP BY ALL
),
verdicts AS (
    SELECT *, if(check_name = 'empty', EXISTS (FROM checked), n_bad_rows = 0) AS passed
    FROM results
)
SELECT
    check_name, passed, n_bad_rows, bad_columns,
    turn IS NOT DISTINCT FROM min(turn) FILTER (NOT passed) OVER () AS first_failure
FROM verdicts
