-- Weeks with more than one row.
SELECT
    productkey,
    catedition,
    abs(weeksout)::INTEGER AS weeks_out,
    count(*) AS n_rows,
    count(DISTINCT (
        springsummer, status, salepriceincvat, forecastperweek, actualsperweek, discontinuedtf
    )) AS n_versions,
    min(weeksout) < 0 AND max(weeksout) > 0 AS both_signs
FROM catalogue_weeks
WHERE productkey IS NOT NULL AND catedition IS NOT NULL AND weeksout IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
