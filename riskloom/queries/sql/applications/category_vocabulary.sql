WITH cells AS (
    SELECT 'application' AS source, place, column_name, value FROM {{application_category_cells}}
    UNION ALL
    SELECT 'previous_application', place, column_name, value FROM {{previous_category_cells}}
    UNION ALL
    SELECT 'bureau', place, column_name, value FROM {{bureau_category_cells}}
)
SELECT source, column_name, value,
    (row_number() OVER (PARTITION BY source ORDER BY place, value) - 1)::INT AS ordinal,
    count(*) AS n_rows
FROM cells
WHERE value IS NOT NULL
GROUP BY source, place, column_name, value
