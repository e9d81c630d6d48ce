-- The newest stored model's score for every applicant of both splits.
WITH terms AS (
    SELECT *, column_name || coalesce('_' || category, '') AS feature
    FROM model_terms
    WHERE model_id = (SELECT max(model_id) FROM model_terms)
), applicants AS (
    SELECT split, sk_id_curr, target FROM {{stacked_applications}}
), history_cells AS (
    SELECT sk_id_curr, value,
        ['previous_application_rollup', 'bureau_rollup', 'pos_cash_rollup', 'credit_card_rollup',
            'payments_rollup'][least(block_number - 1, 5)] AS block,
        ['', '', '', '', '', 'mean_', 'max_', 'min_'][block_number] || feature AS feature
    FROM {{history_feature_cells}}
), cells AS (
    SELECT split, sk_id_curr, 'application_features' AS block, feature, value
    FROM {{application_features}}
    UNION ALL
    SELECT split, sk_id_curr, block, feature, value
    FROM history_cells JOIN applicants USING (sk_id_curr)
), category_columns AS (
    SELECT sk_id_curr, 'application_features' AS block, column_name, 0 AS nobody
    FROM {{application_category_cells}}
    UNION
    SELECT sk_id_curr, 'previous_application_rollup', column_name, 0
    FROM {{previous_category_cells}}
    UNION
    SELECT sk_id_curr, 'bureau_rollup', column_name, 0 FROM {{bureau_category_cells}}
), valued AS (
    SELECT *, coalesce(value, if(category IS NULL, NULL, nobody)) AS found
    FROM applicants CROSS JOIN terms
    LEFT JOIN cells USING (split, sk_id_curr, block, feature)
    LEFT JOIN category_columns USING (sk_id_curr, block, column_name)
)
SELECT split, sk_id_curr, target, model_id,
    (count(*) FILTER (found IS NULL AND block <> 'intercept'))::INT AS n_filled,
    1 / (1 + exp(-sum(weight * least(greatest(coalesce(found, fill), low), high)))) AS p_default
FROM valued
GROUP BY split, sk_id_curr, target, model_id
