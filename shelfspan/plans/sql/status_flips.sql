-- The changes of status so far.
SELECT
    product_group, catalogue_group, weeks_out,
    first_product_range_out, n_product_out_flips, last_product_out_flip_time,
    weeks_since_last_product_out_flip, rate_product_out_flips
FROM $history_features
