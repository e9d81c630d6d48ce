SELECT sk_id_bureau, sk_id_curr, -days_credit AS days_ago,
    coalesce(lag(days_credit) OVER newest_first - days_credit, 0) AS days_diff
FROM bureau
WINDOW newest_first AS (PARTITION BY sk_id_curr ORDER BY days_credit DESC NULLS LAST, sk_id_bureau)
