-- The rows of `features`, scaled and encoded.
WITH numbers AS (
    SELECT product_group, catalogue_group, week_key, split, feature, clipped AS value
    FROM $z_scores
),
flags AS (
    SELECT
        product_group, catalogue_group, week_key,
        domestic::INTEGER AS domestic_bool,
        seasonal::INTEGER AS seasonal_bool,
        range_out_weekly::INTEGER AS range_out_weekly_bool,
        first_product_range_out::INTEGER AS first_product_range_out_bool,
        first_week::INTEGER AS first_week_bool,
        coalesce(string_agg(column_name || '_is_' || level ORDER BY column_name) FILTER (kept), '')
            AS indicators,
        discontinued_target::INTEGER AS discontinued_target_bool
    FROM $known_levels
    GROUP BY ALL
)
SELECT * FROM $numeric_columns JOIN flags USING (product_group, catalogue_group, week_key)
