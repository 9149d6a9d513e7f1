-- The levels that are common enough to keep.
SELECT
    column_name,
    coalesce(
        list(level ORDER BY level_rank)
            FILTER (100 * covered <= if(column_name = 'supplier', 70, 95) * total),
        []
    ) AS values_to_keep
FROM $ranked_levels
GROUP BY ALL
