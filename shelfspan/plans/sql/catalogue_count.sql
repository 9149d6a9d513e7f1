-- The other catalogues of each run's product.
SELECT DISTINCT product_group, catalogue_group, catalogue_count
FROM $history_features
