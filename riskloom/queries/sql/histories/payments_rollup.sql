SELECT sk_id_curr,
    nullif(avg(COLUMNS('^(?:num_|days_|amt_).*')), 'NaN') AS "mean_\0",
    max(COLUMNS('^(?:sk_id_prev|num_|days_|amt_).*')) AS "max_\0",
    min(COLUMNS('^(?:sk_id_prev|num_|days_|amt_).*')) AS "min_\0"
FROM {{owned_payments}}
GROUP BY sk_id_curr
