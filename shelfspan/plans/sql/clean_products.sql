-- The distinct versions of each product after cleaning.
SELECT DISTINCT
    productkey,
    supplier::VARCHAR AS supplier,
    hierarchylevel1::VARCHAR AS specific_category,
    hierarchylevel2::VARCHAR AS broad_category,
    coalesce(diordom = 'DOM', false) AS domestic,
    seasonal
FROM product_details
