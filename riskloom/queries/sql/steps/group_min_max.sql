SELECT sk_id_prev, min(months_balance) AS first_month, max(months_balance) AS last_month
FROM credit_card_balance
GROUP BY sk_id_prev
