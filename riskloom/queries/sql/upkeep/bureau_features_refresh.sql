WITH merged AS {{bureau_delivery_upsert}},
touched AS (
    SELECT sk_id_curr FROM merged WHERE merge_action <> 'kept'
    UNION
    SELECT bureau.sk_id_curr FROM bureau JOIN merged USING (sk_id_bureau)
    WHERE merge_action = 'updated'
)
SELECT sk_id_curr, count(*) AS loan_count,
    avg((credit_active IS DISTINCT FROM 'Closed')::INT) AS active_share,
    nullif(sum(coalesce(amt_credit_sum_debt, 0)) / sum(coalesce(amt_credit_sum, 0)), 'NaN')
        AS debt_credit_ratio,
    sk_id_curr IN (SELECT sk_id_curr FROM touched) AS refreshed
FROM merged
GROUP BY sk_id_curr
