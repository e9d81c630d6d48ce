SELECT table_name, column_name, count(*) AS n_rows,
    count(*) FILTER (text IS NULL OR (column_type = 'DOUBLE' AND text LIKE '%nan')) AS n_missing,
    n_missing / n_rows AS null_share
FROM {{input_cells}}
GROUP BY table_name, column_name
