SELECT sk_id_prev, sk_id_curr, cnt_payment,
    avg(cnt_payment) OVER (PARTITION BY sk_id_curr) AS mean_term
FROM previous_application
