WITH cells AS {{application_features}},
unseen AS (
    SELECT column_name || '_' || value AS feature
    FROM {{default_rate_by_category}}
    WHERE n_train = 0
), layout AS (
    SELECT ordinal, (row_number() OVER (ORDER BY ordinal) - 1)::INT AS feature_index
    FROM cells ANTI JOIN unseen USING (feature)
    WHERE split = 'train'
    GROUP BY ordinal
    HAVING avg((value IS NULL)::INT) < 0.85
)
SELECT sk_id_curr, feature_index, feature, value
FROM cells JOIN layout USING (ordinal)
WHERE split = 'test' AND value IS DISTINCT FROM 0
