-- The values that are clipped or binned.
WITH features AS (FROM $split_features UNION ALL FROM $new_features)
SELECT
    split AS dataset,
    feature,
    count(*) AS n_rows,
    count(*) FILTER (altered) AS n_altered,
    avg(altered::INTEGER) AS share_altered
FROM (
    SELECT split, feature, abs(z) > 6 AS altered FROM $z_scores
    UNION ALL
    SELECT split, column_name, NOT kept FROM $known_levels
)
GROUP BY ALL
