-- Product keys with more than one row.
SELECT
    productkey,
    count(*) AS n_rows,
    count(DISTINCT (supplier, hierarchylevel1, hierarchylevel2, diordom, seasonal)) AS n_versions,
    (SELECT count(*) FROM catalogue_weeks AS w WHERE w.productkey = p.productkey) AS n_week_rows
FROM product_details AS p
GROUP BY productkey
HAVING count(*) > 1
