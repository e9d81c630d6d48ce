WITH timed AS (
    SELECT *, days_entry_payment - days_instalment AS delay,
        CASE WHEN delay IS NOT NULL THEN greatest(delay, 0) END AS days_late
    FROM {{owned_payments}}
)
SELECT sk_id_curr, count(*) AS n_rows,
    count(*) FILTER (amt_payment IS NULL) AS n_unpaid,
    avg((days_late > 0)::INT) AS late_share,
    avg(days_late) AS mean_days_late,
    max(days_late) AS max_days_late,
    avg((amt_payment < amt_instalment)::INT) AS short_share,
    nullif(sum(coalesce(amt_payment, 0)) / sum(coalesce(amt_instalment, 0)), 'NaN') AS paid_ratio
FROM timed
GROUP BY sk_id_curr
