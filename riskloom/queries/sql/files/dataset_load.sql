WITH loaded AS (
    SELECT table_name, column_name, ordinal,
        CASE
            WHEN text IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN NULL
            WHEN column_type = 'DOUBLE' THEN nullif(text::DOUBLE + 0, 'NaN')::VARCHAR
            ELSE text
        END AS value
    FROM {{input_cells}}
)
SELECT table_name, column_name, ordinal, count(*) AS n_rows,
    count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct
FROM loaded
GROUP BY table_name, column_name, ordinal
