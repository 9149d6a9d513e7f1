-- The feature rows of the feed, which need neither a label nor levels.
WITH panel AS (SELECT *, NULL::BOOLEAN AS discontinued_target FROM $feed_panel)
SELECT *, 'new' AS split
FROM $unvalidated_features
WHERE COLUMNS(* EXCLUDE (supplier, specific_category, broad_category, discontinued_target))
    IS NOT NULL
