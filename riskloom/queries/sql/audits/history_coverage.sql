WITH history AS (
    SELECT sk_id_curr, 'bureau' AS source FROM bureau
    UNION ALL SELECT sk_id_curr, 'months' FROM bureau JOIN bureau_balance USING (sk_id_bureau)
    UNION ALL SELECT sk_id_curr, 'previous' FROM previous_application
    UNION ALL SELECT sk_id_curr, 'pos' FROM pos_cash_balance
    UNION ALL SELECT sk_id_curr, 'card' FROM credit_card_balance
    UNION ALL SELECT sk_id_curr, 'payments' FROM installments_payments
)
SELECT split, sk_id_curr,
    nullif(count(*) FILTER (source = 'bureau'), 0) AS n_bureau,
    nullif(count(*) FILTER (source = 'months'), 0) AS n_bureau_months,
    nullif(count(*) FILTER (source = 'previous'), 0) AS n_previous,
    nullif(count(*) FILTER (source = 'pos'), 0) AS n_pos,
    nullif(count(*) FILTER (source = 'card'), 0) AS n_card,
    nullif(count(*) FILTER (source = 'payments'), 0) AS n_payments,
    count(DISTINCT source)::INT AS n_histories
FROM {{stacked_applications}} LEFT JOIN history USING (sk_id_curr)
GROUP BY split, sk_id_curr
