-- The last row of each run of the history, with its features.
SELECT * FROM $history_features
QUALIFY weeks_out = min(weeks_out) OVER (PARTITION BY product_group, catalogue_group)
