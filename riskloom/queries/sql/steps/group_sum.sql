SELECT sk_id_prev, nullif(sum(if(NOT isnan(amt_payment), amt_payment, 0)), 'NaN') AS total_paid
FROM installments_payments
GROUP BY sk_id_prev
