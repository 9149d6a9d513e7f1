-- The data lines of `files`, each with its header and its fields.
WITH texts AS (
    SELECT file_id, [
        line FOR line IN string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
        IF line <> ''
    ] AS lines
    FROM files
),
tables AS (
    SELECT *, [
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ]
        FOR line IN lines
    ] AS cells
    FROM texts
)
SELECT file_id, cells[1] AS header, unnest(lines[2:]) AS line, unnest(cells[2:]) AS fields
FROM tables
