SELECT sk_id_curr, count(DISTINCT channel_type) AS n_channels
FROM previous_application
GROUP BY sk_id_curr
