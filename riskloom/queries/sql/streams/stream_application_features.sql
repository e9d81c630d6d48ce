SELECT sk_id_curr, nullif(amt_annuity / (amt_income_total + 0), 'NaN') AS loan_to_income,
    nb_app, loans AS buro_count, nullif(debt / credit, 'NaN') AS debt_credit_ratio, mean_amt_payment
FROM application_test
LEFT JOIN {{previous_decision_pivot}} USING (sk_id_curr)
LEFT JOIN {{bureau_totals}} USING (sk_id_curr)
LEFT JOIN {{payments_rollup}} USING (sk_id_curr)
