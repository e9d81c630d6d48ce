SELECT sk_id_bureau, sk_id_curr, coalesce(bureau.cnt_credit_prolong, 0) AS cnt_credit_prolong,
    avg(coalesce(bureau.cnt_credit_prolong, 0)) OVER (PARTITION BY sk_id_curr)
        AS avg_creditdays_prolonged
FROM bureau
