-- Single-catalogue products at week 1.
SELECT
    product_group, catalogue_group, range_out_weekly, discontinued_target, n_product_out_flips,
    coalesce(n_product_out_flips = 0 AND range_out_weekly = discontinued_target, false)
        AS easy_case,
    n_product_out_flips = 1 AS lead_time_case
FROM $history_features
WHERE catalogue_count = 0 AND weeks_out = 1
