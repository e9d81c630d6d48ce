-- The indicators follow the ten numeric columns.
SELECT sk_id_prev,
    (9 + dense_rank() OVER (ORDER BY place, value))::INT AS ordinal,
    column_name || '_' || value AS indicator
FROM {{previous_category_cells}}
WHERE value IS NOT NULL
