SELECT column_name, value,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test,
    count(*) FILTER (target = 1) AS n_defaults,
    n_defaults / nullif(n_train, 0) AS default_rate
FROM {{application_category_cells}}
WHERE value IS NOT NULL
GROUP BY column_name, value
