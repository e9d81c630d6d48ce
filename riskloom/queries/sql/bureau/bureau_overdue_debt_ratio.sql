SELECT sk_id_bureau, sk_id_curr, overdue AS total_customer_overdue, debt AS total_customer_debt,
    nullif(overdue / debt, 'NaN') AS overdue_debt_ratio
FROM bureau JOIN {{bureau_totals}} USING (sk_id_curr)
