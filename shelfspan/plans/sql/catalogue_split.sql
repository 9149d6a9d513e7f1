-- The split and size of each catalogue.
SELECT
    catalogue_group,
    split,
    count(*) AS n_rows,
    count(DISTINCT product_group) AS n_products,
    count(*) FILTER (discontinued_target) AS n_discontinued_rows
FROM $split_features
GROUP BY ALL
