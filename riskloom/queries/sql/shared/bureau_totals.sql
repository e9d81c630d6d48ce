-- Each applicant's external credit, debt and overdue amounts, with missing as 0.
SELECT sk_id_curr, count(*) AS loans,
    nullif(sum(if(NOT isnan(amt_credit_sum), amt_credit_sum, 0)), 'NaN') AS credit,
    nullif(sum(if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0)), 'NaN') AS debt,
    nullif(sum(if(NOT isnan(amt_credit_sum_overdue), amt_credit_sum_overdue, 0)), 'NaN') AS overdue
FROM bureau
GROUP BY sk_id_curr
