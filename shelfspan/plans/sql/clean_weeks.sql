-- The rows of `weeks` that have a key, with the panel's columns added.
SELECT
    *,
    productkey::VARCHAR AS product_group,
    catedition::VARCHAR AS catalogue_group,
    abs(weeksout)::INTEGER AS weeks_out,
    CASE WHEN isfinite(salepriceincvat) THEN salepriceincvat END AS price,
    coalesce(status <> 'RI', true) AS range_out_weekly,
    CASE WHEN isfinite(forecastperweek) THEN forecastperweek END
        AS forecasted_remaining_sales_weekly,
    CASE WHEN isfinite(actualsperweek) THEN actualsperweek END AS actual_completed_sales_weekly
FROM weeks
WHERE productkey IS NOT NULL AND catedition IS NOT NULL AND weeksout IS NOT NULL
