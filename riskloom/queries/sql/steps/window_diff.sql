SELECT sk_id_prev, sk_id_curr, days_decision,
    days_decision - lag(days_decision) OVER in_order AS gap_days
FROM previous_application
WINDOW in_order AS (PARTITION BY sk_id_curr ORDER BY days_decision NULLS LAST, sk_id_prev)
