SELECT table_name, sk_id_prev, sk_id_curr, months_balance,
    if(isnan(COLUMNS('^cnt_inst.*')), NULL, COLUMNS('^cnt_inst.*')) AS "\0",
    name_contract_status, sk_dpd, sk_dpd_def, received_at,
    if(isnan(COLUMNS('^amt_.*')), NULL, COLUMNS('^amt_.*')) AS "\0",
    cnt_drawings
FROM (
    SELECT 'pos_cash_balance' AS table_name, * FROM pos_cash_balance
    UNION ALL BY NAME
    SELECT 'credit_card_balance' AS table_name, * FROM credit_card_balance
)
