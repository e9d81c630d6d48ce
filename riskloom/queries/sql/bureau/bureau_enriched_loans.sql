SELECT sk_id_bureau, sk_id_curr, credit_active, credit_currency, credit_type,
    days_credit, credit_day_overdue,
    if(isnan(days_enddate_fact), NULL, days_enddate_fact) AS days_enddate_fact,
    extended.cnt_credit_prolong,
    if(NOT isnan(amt_credit_sum), amt_credit_sum, 0) AS amt_credit_sum,
    if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0) AS amt_credit_sum_debt,
    if(isnan(amt_credit_sum_limit), NULL, amt_credit_sum_limit) AS amt_credit_sum_limit,
    if(NOT isnan(amt_credit_sum_overdue), amt_credit_sum_overdue, 0) AS amt_credit_sum_overdue,
    if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
    history.* EXCLUDE (sk_id_bureau, sk_id_curr),
    bureau_loan_count, bureau_loan_types, average_loan_type,
    credit_active_binary, active_loans_percentage_test,
    days_diff, credit_enddate_percentage, days_enddate_diff,
    debt_credit_ratio, overdue_debt_ratio, avg_creditdays_prolonged
FROM bureau
JOIN {{bureau_status_history}} AS history USING (sk_id_bureau, sk_id_curr)
JOIN {{bureau_loan_mix}} USING (sk_id_bureau, sk_id_curr)
JOIN {{bureau_active_share}} USING (sk_id_bureau, sk_id_curr)
JOIN {{bureau_credit_gap}} USING (sk_id_bureau, sk_id_curr)
JOIN {{bureau_future_share}} USING (sk_id_bureau, sk_id_curr)
JOIN {{bureau_enddate_gap}} USING (sk_id_bureau, sk_id_curr)
JOIN {{bureau_debt_credit_ratio}} USING (sk_id_bureau, sk_id_curr)
JOIN {{bureau_overdue_debt_ratio}} USING (sk_id_bureau, sk_id_curr)
JOIN {{bureau_avg_prolonged}} AS extended USING (sk_id_bureau, sk_id_curr)
