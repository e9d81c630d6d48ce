SELECT sk_id_curr, row_number() OVER history AS seq,
    sk_id_prev, num_instalment_number, days_entry_payment,
    days_entry_payment - lag(days_entry_payment) OVER history AS gap_days
FROM {{owned_payments}}
WINDOW history AS (
    PARTITION BY sk_id_curr
    ORDER BY days_entry_payment NULLS LAST, sk_id_prev, num_instalment_number NULLS LAST
)
