-- The accepted product lines.
SELECT
    file_id,
    try_cast(texts[1] AS BIGINT) AS productkey,
    try_cast(texts[2] AS BIGINT) AS supplier,
    try_cast(texts[3] AS BIGINT) AS hierarchylevel1,
    try_cast(texts[4] AS BIGINT) AS hierarchylevel2,
    texts[5] AS diordom,
    try_cast(texts[6] AS BOOLEAN) AS seasonal
FROM $product_lines
WHERE verdict = 'accepted'
