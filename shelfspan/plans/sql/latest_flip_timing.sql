-- When the current status began.
SELECT
    product_group, catalogue_group, weeks_out,
    range_out_weekly,
    n_product_out_flips + 1 AS spell_number,
    status_since_week,
    status_since_week - weeks_out AS weeks_in_status
FROM $history_features
