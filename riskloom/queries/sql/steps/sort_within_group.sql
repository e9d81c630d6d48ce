SELECT sk_id_prev, sk_id_curr, days_decision, row_number() OVER newest_first AS recency
FROM previous_application
WINDOW newest_first AS (PARTITION BY sk_id_curr ORDER BY days_decision DESC NULLS LAST, sk_id_prev)
