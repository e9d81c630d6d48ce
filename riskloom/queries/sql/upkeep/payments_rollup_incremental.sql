WITH batches AS (
    SELECT sk_id_curr, count(*) AS n_rows,
        CASE
            WHEN max(received_at) < TIMESTAMP '2024-01-01' THEN 0
            WHEN max(received_at) < TIMESTAMP '2024-07-01' THEN 1
            WHEN max(received_at) < TIMESTAMP '2025-01-01' THEN 2
            ELSE 3
        END AS last_batch
    FROM installments_payments
    GROUP BY sk_id_curr
)
SELECT * FROM batches JOIN {{payments_rollup}} USING (sk_id_curr)
