SELECT sk_id_prev, num_instalment_number, days_instalment,
    if(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment
FROM installments_payments
