SELECT sk_id_bureau, sk_id_curr, days_credit_enddate
FROM bureau
WHERE days_credit_enddate > 0 AND NOT isnan(days_credit_enddate)
