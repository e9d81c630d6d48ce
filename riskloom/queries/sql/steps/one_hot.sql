WITH categories AS {{bureau_category_cells}},
levels AS (SELECT DISTINCT place, value AS level FROM categories WHERE value IS NOT NULL)
SELECT sk_id_bureau, (dense_rank() OVER (ORDER BY place, level) - 1)::INT AS feature_index,
    column_name || '_' || level AS feature, (value IS NOT DISTINCT FROM level)::DOUBLE AS value
FROM categories JOIN levels USING (place)
