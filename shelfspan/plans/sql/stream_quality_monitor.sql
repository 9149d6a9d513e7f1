-- Defective records by the UTC day on which they came in.
WITH records AS (
    SELECT DISTINCT
        record_id,
        make_timestamp(epoch_us(received_at))::DATE AS received_date,
        list_bool_or([
            productkey ISNULL, catedition ISNULL, springsummer ISNULL, weeksout ISNULL,
            status ISNULL, salepriceincvat ISNULL, forecastperweek ISNULL, actualsperweek ISNULL
        ]) AS has_null,
        [salepriceincvat, forecastperweek, actualsperweek] AS numbers,
        len([x FOR x IN numbers IF isinf(x)]) > 0 AS has_infinity,
        len([x FOR x IN numbers IF isnan(x)]) > 0 AS has_nan
    FROM week_feed
)
SELECT
    received_date,
    count(*) AS n_records,
    count(*) FILTER (has_null) AS n_with_null,
    count(*) FILTER (has_infinity) AS n_with_infinite,
    count(*) FILTER (has_nan) AS n_with_nan,
    count(*) FILTER (NOT (has_null OR has_infinity OR has_nan)) AS n_clean
FROM records
GROUP BY ALL
