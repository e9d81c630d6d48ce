WITH categories AS {{application_category_cells}},
levels AS (SELECT DISTINCT place, value AS level FROM categories WHERE value IS NOT NULL),
cells AS (
    SELECT split, sk_id_curr, 1 AS part, place, '' AS level, feature, value
    FROM {{application_number_cells}}
    UNION ALL
    SELECT split, sk_id_curr, 2, 0, '', 'loan_to_income',
        nullif(amt_annuity / (amt_income_total + 0), 'NaN')
    FROM {{stacked_applications}}
    UNION ALL
    SELECT split, sk_id_curr, 3, place, level, column_name || '_' || level,
        (value IS NOT DISTINCT FROM level)::DOUBLE
    FROM categories JOIN levels USING (place)
)
SELECT split, sk_id_curr,
    (row_number() OVER (PARTITION BY split, sk_id_curr ORDER BY part, place, level) - 1)::INT
        AS ordinal,
    feature, value
FROM cells
