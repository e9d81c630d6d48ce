SELECT split, sk_id_curr, (dense_rank() OVER (ORDER BY place, value) - 1)::INT AS feature_index,
    column_name || '_' || value AS feature
FROM {{application_category_cells}}
WHERE value IS NOT NULL
