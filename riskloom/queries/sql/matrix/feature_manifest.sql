WITH cells AS (
    SELECT 1 AS block_number, ordinal AS place, feature, value, split = 'train' AS in_train
    FROM {{application_features}}
    UNION ALL
    SELECT block_number, place, feature, value,
        sk_id_curr IN (SELECT sk_id_curr FROM application_train)
    FROM {{history_feature_cells}}
), features AS (
    SELECT block_number, place, feature AS name,
        (SELECT count(*) FROM application_train) AS applicants,
        count(value) FILTER (in_train) AS present,
        row_number() OVER (PARTITION BY feature ORDER BY block_number) AS occurrence,
        count(*) OVER (PARTITION BY feature) AS occurrences
    FROM cells
    GROUP BY block_number, place, feature
)
SELECT (row_number() OVER (ORDER BY block_number, place) - 1)::INT AS ordinal,
    -- Occurrences of a name pair off as _x and _y; an odd one out stays bare.
    name || if(occurrence % 2 = 0, '_y', if(occurrence < occurrences, '_x', '')) AS feature,
    ['application', 'previous', 'bureau', 'pos', 'card',
        'payments_mean', 'payments_max', 'payments_min'][block_number] AS block,
    (applicants - present) / applicants AS train_null_share,
    train_null_share < 0.85 AS kept,
    if(kept, row_number() OVER (PARTITION BY kept ORDER BY block_number, place) - 1, NULL)::INT
        AS feature_index
FROM features
