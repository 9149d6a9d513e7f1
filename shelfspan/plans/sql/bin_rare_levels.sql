-- The panel's levels, binned.
WITH features AS $clean_panel,
binned AS (
    SELECT
        product_group, catalogue_group, weeks_out, column_name,
        if(kept, level, 'other_unknown') AS level
    FROM $known_levels
)
SELECT * FROM binned
PIVOT (first(level) FOR column_name IN (supplier, specific_category, broad_category))
