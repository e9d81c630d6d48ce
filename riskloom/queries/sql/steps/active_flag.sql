SELECT sk_id_bureau, credit_active, (credit_active IS DISTINCT FROM 'Closed')::INT AS is_open
FROM bureau
