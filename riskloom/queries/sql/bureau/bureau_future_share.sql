SELECT sk_id_bureau, sk_id_curr,
    coalesce(if(isnan(days_credit_enddate), NULL, days_credit_enddate) > 0, false)::INT
        AS credit_enddate_binary,
    avg(credit_enddate_binary) OVER (PARTITION BY sk_id_curr) AS credit_enddate_percentage
FROM bureau
