-- The accepted weekly lines.
SELECT
    file_id,
    try_cast(texts[1] AS BIGINT) AS productkey,
    try_cast(texts[2] AS BIGINT) AS catedition,
    try_cast(texts[3] AS BOOLEAN) AS springsummer,
    try_cast(texts[4] AS BIGINT) AS weeksout,
    texts[5] AS status,
    try_cast(texts[6] AS DOUBLE) AS salepriceincvat,
    try_cast(texts[7] AS DOUBLE) AS forecastperweek,
    try_cast(texts[8] AS DOUBLE) AS actualsperweek,
    try_cast(texts[9] AS BOOLEAN) AS discontinuedtf
FROM $week_lines
WHERE verdict = 'accepted'
