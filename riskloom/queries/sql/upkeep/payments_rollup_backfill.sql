SELECT snapshot_year, sk_id_curr, count(*) AS n_rows,
    nullif(avg(amt_instalment), 'NaN') AS mean_amt_instalment,
    nullif(avg(amt_payment), 'NaN') AS mean_amt_payment,
    max(amt_payment) AS max_amt_payment,
    min(amt_payment) AS min_amt_payment,
    max(days_entry_payment) AS max_days_entry_payment
FROM (SELECT *, unnest(range(2018, 2026))::INT AS snapshot_year FROM {{owned_payments}})
WHERE received_at < make_date(snapshot_year, 1, 1)
GROUP BY snapshot_year, sk_id_curr
