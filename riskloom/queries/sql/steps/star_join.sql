WITH pos AS (
    SELECT sk_id_curr, months_balance AS months_balance_x, COLUMNS('^cnt_'),
        COLUMNS('^(?:sk_dpd|nunique_).*')::DOUBLE AS "\0_x"
    FROM {{pos_cash_rollup}}
), card AS (
    SELECT sk_id_curr, months_balance AS months_balance_y, COLUMNS('^(amt|cnt)_'),
        COLUMNS('^(?:sk_dpd|nunique_).*')::DOUBLE AS "\0_y"
    FROM {{credit_card_rollup}}
)
SELECT *
FROM (SELECT split, sk_id_curr FROM {{stacked_applications}})
LEFT JOIN pos USING (sk_id_curr)
LEFT JOIN card USING (sk_id_curr)
