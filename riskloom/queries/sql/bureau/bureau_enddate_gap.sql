WITH gaps AS (
    SELECT sk_id_bureau,
        days_credit_enddate - lag(days_credit_enddate) OVER soonest_first AS gap,
        coalesce(trunc(gap), 0)::BIGINT AS days_enddate_diff
    FROM bureau
    WHERE if(isnan(days_credit_enddate), NULL, days_credit_enddate) > 0
    WINDOW soonest_first AS (PARTITION BY sk_id_curr ORDER BY days_credit_enddate, sk_id_bureau)
)
SELECT sk_id_bureau, sk_id_curr, days_enddate_diff
FROM bureau LEFT JOIN gaps USING (sk_id_bureau)
