WITH totals AS (
    SELECT sk_id_curr, count(amt_payment) AS n_payments, count(DISTINCT sk_id_prev) AS n_contracts,
        nullif(sum(coalesce(amt_payment, 0)), 'NaN') AS total_paid,
        nullif(avg(amt_payment), 'NaN') AS mean_paid
    FROM {{owned_payments}}
    GROUP BY sk_id_curr
)
SELECT sk_id_prev, sk_id_curr, num_instalment_number,
    if(isnan(amt_payment), NULL, amt_payment) AS amt_payment,
    n_payments, n_contracts, total_paid, mean_paid,
    nullif(amt_payment / mean_paid, 'NaN') AS payment_to_mean
FROM installments_payments LEFT JOIN totals USING (sk_id_curr)
