-- The share of the training rows that each level has.
SELECT
    column_name, level, n_rows, level_rank,
    n_rows / total AS share,
    covered / total AS cumulative_share
FROM $ranked_levels
