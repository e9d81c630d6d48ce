SELECT sk_id_bureau, sk_id_curr, summary.* EXCLUDE (sk_id_bureau)
FROM {{reported_loan_summary}} AS summary LEFT JOIN bureau USING (sk_id_bureau)
