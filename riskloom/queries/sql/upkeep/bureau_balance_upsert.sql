SELECT sk_id_bureau, months_balance, status, received_at,
    min(received_at) OVER (PARTITION BY sk_id_bureau, months_balance) AS first_received_at
FROM bureau_balance
QUALIFY row_number() OVER (
    PARTITION BY sk_id_bureau, months_balance ORDER BY received_at DESC, status DESC NULLS LAST
) = 1
