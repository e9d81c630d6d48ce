SELECT sk_id_bureau, sk_id_curr,
    avg(days_enddate_diff) OVER (PARTITION BY sk_id_curr) AS avg_enddate_future
FROM {{bureau_enddate_gap}}
