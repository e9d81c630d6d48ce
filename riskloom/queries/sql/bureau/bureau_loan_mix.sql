SELECT sk_id_bureau, sk_id_curr,
    count(*) OVER owner AS bureau_loan_count,
    count(DISTINCT credit_type) OVER owner AS bureau_loan_types,
    bureau_loan_count::DOUBLE / bureau_loan_types AS average_loan_type
FROM bureau
WINDOW owner AS (PARTITION BY sk_id_curr)
