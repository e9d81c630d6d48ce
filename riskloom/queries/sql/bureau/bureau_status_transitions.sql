WITH standing AS {{bureau_balance_upsert}},
steps AS (
    SELECT coalesce(status, 'nan') AS from_status,
        coalesce(lead(status) OVER months, 'nan') AS to_status
    FROM standing
    WINDOW months AS (PARTITION BY sk_id_bureau ORDER BY months_balance)
    QUALIFY lead(months_balance) OVER months = months_balance + 1
)
SELECT from_status, to_status, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM steps
GROUP BY from_status, to_status
