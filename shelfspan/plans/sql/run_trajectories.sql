-- The feature table with one row per run.
SELECT
    product_group,
    catalogue_group,
    arg_min(COLUMNS('^(supplier|.*_category|domestic|seasonal|price)'), weeks_out),
    arg_min(COLUMNS('catalogue_count|start_runtime'), weeks_out),
    arg_min(discontinued_target, weeks_out) AS discontinued_target,
    list(COLUMNS(* EXCLUDE (
        product_group, catalogue_group, supplier, specific_category, broad_category, domestic,
        seasonal, price, catalogue_count, start_runtime, discontinued_target
    )) ORDER BY weeks_out DESC)
FROM $feature_table
GROUP BY product_group, catalogue_group
