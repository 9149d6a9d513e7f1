-- Runs without one price and one label.
SELECT
    product_group,
    catalogue_group,
    count(*)::INTEGER AS n_weeks,
    count(DISTINCT price)::INTEGER AS n_prices,
    min(price) AS min_price,
    max(price) AS max_price,
    count(DISTINCT discontinued_target)::INTEGER AS n_labels,
    (count(*) - count(discontinued_target))::INTEGER AS n_unlabelled
FROM $clean_panel
GROUP BY ALL
HAVING n_prices <> 1 OR n_labels <> 1 OR n_unlabelled > 0
