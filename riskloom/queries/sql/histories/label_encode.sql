SELECT table_name, sk_id_prev, sk_id_curr, months_balance,
    coalesce(name_contract_status, 'nan') AS status_text,
    dense_rank() OVER (PARTITION BY table_name ORDER BY status_text) - 1 AS status_code
FROM (
    SELECT 'pos_cash_balance' AS table_name, * FROM pos_cash_balance
    UNION ALL BY NAME
    SELECT 'credit_card_balance' AS table_name, * FROM credit_card_balance
)
