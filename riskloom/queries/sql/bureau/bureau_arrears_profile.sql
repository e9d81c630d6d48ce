WITH months AS (
    SELECT sk_id_curr, sk_id_bureau, months_balance,
        CASE WHEN status IN ('0', '1', '2', '3', '4', '5') THEN status::INT END AS bucket
    FROM bureau LEFT JOIN bureau_balance USING (sk_id_bureau)
)
SELECT sk_id_curr,
    count(DISTINCT sk_id_bureau) AS n_loans,
    count(DISTINCT sk_id_bureau) FILTER (months_balance IS NOT NULL) AS n_reported_loans,
    count(DISTINCT sk_id_bureau) FILTER (bucket > 0) AS n_arrears_loans,
    count(DISTINCT months_balance) FILTER (bucket > 0) AS n_arrears_months,
    max(bucket) AS worst_bucket,
    max(months_balance) FILTER (bucket > 0) AS last_arrears_month
FROM months
GROUP BY sk_id_curr
