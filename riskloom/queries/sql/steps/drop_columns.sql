SELECT months_balance, if(isnan(COLUMNS('^cnt_.*')), NULL, COLUMNS('^cnt_.*')) AS "\0",
    name_contract_status, sk_dpd, sk_dpd_def
FROM pos_cash_balance
