SELECT sk_id_curr, credit_type, count(*) AS n_rows
FROM bureau
WHERE credit_type IS NOT NULL
GROUP BY sk_id_curr, credit_type
