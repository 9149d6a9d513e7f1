-- The feature table with the split of each row.
WITH aged AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY catalogue_group::BIGINT DESC) AS age,
        round_even(count(DISTINCT catalogue_group) OVER () / 10, 0) AS held_out
    FROM $feature_table
)
SELECT
    * EXCLUDE (age, held_out),
    CASE WHEN age <= held_out THEN 'test' WHEN age <= 2 * held_out THEN 'eval' ELSE 'train' END
        AS split
FROM aged
