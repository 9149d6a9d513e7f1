-- The clipped z-scores, back in their original units.
WITH features AS $split_features,
numbers AS (
    SELECT
        product_group, catalogue_group, week_key, split, feature,
        round(clipped * spread + mean_stat, 6) AS value
    FROM $z_scores
)
SELECT * FROM $numeric_columns
