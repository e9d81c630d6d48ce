SELECT sk_id_prev, avg((sk_dpd > 0)::INT) AS late_share FROM pos_cash_balance GROUP BY sk_id_prev
