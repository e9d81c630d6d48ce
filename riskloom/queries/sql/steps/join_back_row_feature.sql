WITH approvals AS (
    SELECT sk_id_prev, days_decision - lag(days_decision) OVER in_order AS days_since_approval
    FROM previous_application
    WHERE name_contract_status = 'Approved'
    WINDOW in_order AS (PARTITION BY sk_id_curr ORDER BY days_decision NULLS LAST, sk_id_prev)
)
SELECT sk_id_prev, sk_id_curr, name_contract_status, days_decision, days_since_approval
FROM previous_application LEFT JOIN approvals USING (sk_id_prev)
