SELECT sk_id_prev, count(*) FILTER (NOT isnan(amt_payment)) AS n_payments
FROM installments_payments
GROUP BY sk_id_prev
