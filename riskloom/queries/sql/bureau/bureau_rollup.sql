WITH numbers AS (
    SELECT * EXCLUDE (sk_id_bureau, credit_active, credit_currency, credit_type)
    FROM {{bureau_enriched_loans}}
), listed AS (
    SELECT sk_id_curr,
        [unpack(alias(COLUMNS(* EXCLUDE (sk_id_curr))))] AS names,
        [unpack(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE)] AS cells
    FROM numbers
), number_cells AS (
    SELECT sk_id_curr, generate_subscripts(names, 1) AS place,
        unnest(names) AS feature, unnest(cells) AS value
    FROM listed
), categories AS {{bureau_category_cells}},
levels AS (SELECT DISTINCT place, value AS level FROM categories WHERE value IS NOT NULL),
features AS (
    SELECT sk_id_curr, 1 AS part, place, '' AS level, feature, nullif(avg(value), 'NaN') AS value
    FROM number_cells
    GROUP BY sk_id_curr, place, feature
    UNION ALL
    SELECT sk_id_curr, 2, place, level, column_name || '_' || level,
        coalesce(hits, 0) / n_rows
    FROM (SELECT sk_id_curr, place, column_name, count(*) AS n_rows FROM categories GROUP BY ALL)
    JOIN levels USING (place)
    LEFT JOIN (
        SELECT sk_id_curr, place, value AS level, count(*) AS hits FROM categories GROUP BY ALL
    ) USING (sk_id_curr, place, level)
    UNION ALL
    SELECT sk_id_curr, 3, 0, '', 'buro_count', count(*) FROM bureau GROUP BY sk_id_curr
)
SELECT sk_id_curr,
    (row_number() OVER (PARTITION BY sk_id_curr ORDER BY part, place, level) - 1)::INT AS ordinal,
    feature, value
FROM features
