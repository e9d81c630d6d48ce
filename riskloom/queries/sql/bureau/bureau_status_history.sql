SELECT sk_id_bureau, sk_id_curr, summary.* EXCLUDE (sk_id_bureau)
FROM bureau LEFT JOIN {{reported_loan_summary}} AS summary USING (sk_id_bureau)
