-- The rule for easy cases.
SELECT
    product_group, catalogue_group, weeks_out,
    CASE
        WHEN catalogue_count > 0 OR n_product_out_flips > 0 THEN NULL
        WHEN n_missing_runtimes > 0 OR first_product_range_out THEN true
        ELSE false
    END AS easy_pred_discontinue,
    CASE
        WHEN easy_pred_discontinue IS NULL THEN true
        ELSE easy_pred_discontinue = discontinued_target
    END AS accuracy
FROM $history_features
