WITH layout AS (
    SELECT feature_index, feature, ordinal - first AS place,
        dense_rank() OVER (ORDER BY first) AS block_number
    FROM (SELECT *, min(ordinal) OVER (PARTITION BY block) AS first FROM {{feature_manifest}})
), own AS (
    SELECT split, sk_id_curr, 1 AS block_number, ordinal AS place, value AS own_value
    FROM {{application_features}}
), histories AS (
    SELECT sk_id_curr, block_number, place, value AS history_value FROM {{history_feature_cells}}
), wanted AS (
    SELECT split, sk_id_curr, target,
        unnest((SELECT list(layout) FROM layout WHERE feature_index IS NOT NULL), recursive := true)
    FROM {{stacked_applications}}
)
SELECT split, sk_id_curr, target, feature_index, feature,
    coalesce(own_value, history_value) AS value
FROM wanted
LEFT JOIN own USING (split, sk_id_curr, block_number, place)
LEFT JOIN histories USING (sk_id_curr, block_number, place)
