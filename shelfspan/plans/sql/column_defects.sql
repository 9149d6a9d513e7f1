-- The defects in each column of `checked`, which must have rows.
SELECT
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (defect = 'missing') AS n_null,
    count(*) FILTER (defect = 'infinite') AS n_infinite,
    count(*) FILTER (defect = 'not_a_number') AS n_nan
FROM $value_defects
GROUP BY ALL
