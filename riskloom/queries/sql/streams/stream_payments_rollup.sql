SELECT *
FROM (SELECT sk_id_curr, count(*) AS n_rows FROM installments_payments GROUP BY sk_id_curr)
JOIN {{payments_rollup}} USING (sk_id_curr)
