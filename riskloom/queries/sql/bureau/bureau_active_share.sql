SELECT sk_id_bureau, sk_id_curr,
    (credit_active IS DISTINCT FROM 'Closed')::INT AS credit_active_binary,
    avg(credit_active_binary) OVER (PARTITION BY sk_id_curr) AS active_loans_percentage_test
FROM bureau
