WITH contract_rows AS (
    SELECT 'pos_cash_balance' AS child_table, sk_id_prev, sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', sk_id_prev, sk_id_curr FROM credit_card_balance
    UNION ALL SELECT 'installments_payments', sk_id_prev, sk_id_curr FROM installments_payments
), children AS (
    SELECT child_table, 'sk_id_prev' AS key_column, sk_id_prev AS id, sk_id_curr AS claimed_owner
    FROM contract_rows
    UNION ALL SELECT child_table, 'sk_id_curr', sk_id_curr, NULL FROM contract_rows
    UNION ALL SELECT 'bureau', 'sk_id_curr', sk_id_curr, NULL FROM bureau
    UNION ALL SELECT 'previous_application', 'sk_id_curr', sk_id_curr, NULL
        FROM previous_application
    UNION ALL SELECT 'bureau_balance', 'sk_id_bureau', sk_id_bureau, NULL FROM bureau_balance
), parents AS (
    SELECT 'sk_id_prev' AS key_column, sk_id_prev AS id, sk_id_curr AS owner, true AS known
    FROM previous_application
    UNION SELECT 'sk_id_bureau', sk_id_bureau, NULL, true FROM bureau
    UNION SELECT 'sk_id_curr', sk_id_curr, NULL, true FROM {{stacked_applications}}
), matched AS (
    SELECT *, count(id) OVER (PARTITION BY child_table, key_column, id) AS rows_of_key
    FROM children LEFT JOIN parents USING (key_column, id)
)
SELECT child_table, key_column, count(*) AS n_rows,
    count(*) - count(id) AS n_null_keys,
    count(id) FILTER (known IS NULL) AS n_orphan_rows,
    count(DISTINCT id) FILTER (known IS NULL) AS n_orphan_keys,
    (SELECT count(*) FROM parents WHERE parents.key_column = matched.key_column)
        - count(DISTINCT id) FILTER (known) AS n_childless_parents,
    max(rows_of_key) AS max_rows_per_key,
    CASE WHEN key_column = 'sk_id_prev' THEN count(*) FILTER (claimed_owner <> owner) END
        AS n_wrong_owner
FROM matched
GROUP BY child_table, key_column
