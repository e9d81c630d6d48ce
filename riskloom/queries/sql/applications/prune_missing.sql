WITH cells AS (
    SELECT *, (text IS NULL OR (column_type = 'DOUBLE' AND text LIKE '%nan'))::INT AS missing
    FROM {{input_cells}}
    WHERE table_name LIKE 'application%' AND column_name NOT IN ('sk_id_curr', 'target', 'file_pos')
), shares AS (
    SELECT column_name,
        min(ordinal) FILTER (table_name = 'application_train') AS place,
        avg(missing) FILTER (table_name = 'application_train') AS train_null_share,
        avg(missing) FILTER (table_name = 'application_test') AS test_null_share,
        train_null_share < 0.85 AS kept
    FROM cells
    GROUP BY column_name
)
SELECT column_name, train_null_share, test_null_share, kept,
    CASE WHEN kept THEN row_number() OVER (PARTITION BY kept ORDER BY place) - 1 END::INT
        AS kept_ordinal
FROM shares
