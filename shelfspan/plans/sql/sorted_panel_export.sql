-- The clean panel with row positions.
SELECT
    *,
    row_number() OVER (ORDER BY product_group, catalogue_group::BIGINT, weeks_out DESC)
        AS row_position
FROM $clean_panel
