-- The monthly reports of every loan that has at least one status, known to the bureau table or not.
SELECT sk_id_bureau,
    nullif(count(*) FILTER (status = '0'), 0) AS status_0,
    nullif(count(*) FILTER (status = '1'), 0) AS status_1,
    nullif(count(*) FILTER (status = '2'), 0) AS status_2,
    nullif(count(*) FILTER (status = '3'), 0) AS status_3,
    nullif(count(*) FILTER (status = '4'), 0) AS status_4,
    nullif(count(*) FILTER (status = '5'), 0) AS status_5,
    nullif(count(*) FILTER (status = 'C'), 0) AS status_c,
    nullif(count(*) FILTER (status = 'X'), 0) AS status_x,
    count(*) AS months_count,
    min(months_balance) AS months_min,
    max(months_balance) AS months_max
FROM bureau_balance
GROUP BY sk_id_bureau
HAVING count(status) > 0
