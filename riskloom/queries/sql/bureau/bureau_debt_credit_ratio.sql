SELECT sk_id_bureau, sk_id_curr, debt AS total_customer_debt, credit AS total_customer_credit,
    nullif(debt / credit, 'NaN') AS debt_credit_ratio
FROM bureau JOIN {{bureau_totals}} USING (sk_id_curr)
