SELECT split, sk_id_curr, target, debt AS total_debt, credit AS total_credit,
    nullif(debt / credit, 'NaN') AS debt_credit_ratio,
    nullif(debt / (amt_income_total + 0), 'NaN') AS debt_to_income
FROM {{stacked_applications}} LEFT JOIN {{bureau_totals}} USING (sk_id_curr)
