SELECT sk_id_prev, months_balance, cnt_drawings,
    (sum(coalesce(cnt_drawings, 0)) OVER (PARTITION BY sk_id_prev))::BIGINT AS total_drawings
FROM credit_card_balance
