-- The fields of each non-empty line of the delivery; NULL as a whole where the quoting is broken.
WITH split_up AS (
    SELECT file_pos, line,
        CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
            THEN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) END AS raw
    FROM bureau_csv
    WHERE line <> ''
), unquoted AS (
    SELECT *, [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS texts FROM split_up
)
SELECT file_pos, line, texts,
    [if(f IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, f) FOR f IN texts] AS fields,
    [if(regexp_full_match(f, '[+-]?\d+'), try_cast(f AS BIGINT), NULL) FOR f IN texts] AS longs,
    [
        if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            try_cast(f AS DOUBLE), NULL)
        FOR f IN texts
    ] AS doubles
FROM unquoted
