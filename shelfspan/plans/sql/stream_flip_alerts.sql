-- The changes of status among the latest weeks.
WITH panel AS $latest_weeks
SELECT
    productkey, catedition, weeks_out,
    weeks_history[-2] AS previous_weeks_out,
    range_out_weekly,
    n_product_out_flips AS flip_number
FROM $weekly_features
WHERE range_out_weekly <> range_out_history[-2]
