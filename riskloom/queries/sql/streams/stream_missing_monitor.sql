WITH watched AS (
    SELECT strftime(received_at, '%Y-%m') AS delivery_month,
        name_contract_status IS NULL AS name_contract_status,
        coalesce(isnan(COLUMNS('^(?:sk_id_curr|amt_|cnt_|sk_dpd).*')::DOUBLE), true) AS "\0"
    FROM credit_card_balance
)
SELECT delivery_month, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
    n_missing / n_rows AS null_share, null_share >= 0.85 AS too_sparse
FROM (UNPIVOT watched ON COLUMNS(* EXCLUDE (delivery_month)) INTO NAME column_name VALUE missing)
GROUP BY delivery_month, column_name
