SELECT sk_id_curr,
    nullif(count(*) FILTER (credit_active = 'Active'), 0) AS n_active,
    nullif(count(*) FILTER (credit_active = 'Closed'), 0) AS n_closed,
    nullif(count(*) FILTER (credit_active = 'Sold'), 0) AS n_sold
FROM bureau
GROUP BY sk_id_curr
