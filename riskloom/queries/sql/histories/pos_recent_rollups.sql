SELECT sk_id_curr, horizon_months, count(*) AS n_rows,
    count(DISTINCT sk_id_prev) AS n_contracts,
    count(DISTINCT coalesce(name_contract_status, 'nan')) AS n_statuses,
    avg(sk_dpd) AS mean_sk_dpd,
    max(sk_dpd) AS max_sk_dpd,
    nullif(avg(if(isnan(cnt_instalment_future), NULL, cnt_instalment_future)), 'NaN')
        AS mean_cnt_instalment_future
FROM (SELECT *, unnest([3, 6, 12, 24]) AS horizon_months FROM pos_cash_balance)
WHERE sk_id_curr IS NOT NULL AND months_balance >= -horizon_months
GROUP BY sk_id_curr, horizon_months
