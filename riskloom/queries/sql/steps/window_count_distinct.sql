SELECT sk_id_prev, sk_id_curr, code_reject_reason,
    count(DISTINCT code_reject_reason) OVER (PARTITION BY sk_id_curr) AS n_reasons
FROM previous_application
