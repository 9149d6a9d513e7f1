-- Each line of `files`, with the `texts` of the columns in `layout` and what becomes of the line.
SELECT
    file_id,
    line,
    [fields[list_position(header, name)] FOR name IN names] AS texts,
    CASE
        WHEN NOT list_has_all(header, names) THEN 'missing_column'
        WHEN len(fields) <> len(header) THEN 'wrong_field_count'
        WHEN list_bool_or([
            texts[i] IS NOT NULL AND NOT CASE kinds[i]
                WHEN 'integer' THEN
                    regexp_full_match(texts[i], '[+-]?\d+') AND try_cast(texts[i] AS BIGINT) NOTNULL
                WHEN 'decimal' THEN
                    regexp_full_match(texts[i], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                WHEN 'flag' THEN lower(texts[i]) IN ('true', 'false')
                ELSE true
            END
            FOR i IN range(1, len(names) + 1)
        ]) THEN 'bad_value'
        ELSE 'accepted'
    END AS verdict
FROM $csv_lines, layout
