-- The levels of the train split, most frequent first, with the rows covered so far.
WITH features AS (FROM $split_features WHERE split = 'train')
SELECT
    column_name,
    level,
    count(*) AS n_rows,
    row_number() OVER ranking AS level_rank,
    sum(count(*)) OVER ranking AS covered,
    sum(count(*)) OVER (PARTITION BY column_name) AS total
FROM $level_values
GROUP BY column_name, level
WINDOW ranking AS (PARTITION BY column_name ORDER BY count(*) DESC, level)
