SELECT sk_id_bureau, try_cast(trunc(days_credit_enddate - days_credit) AS BIGINT) AS term_days
FROM bureau
