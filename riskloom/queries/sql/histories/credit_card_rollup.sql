WITH coded AS (
    SELECT *, dense_rank() OVER (ORDER BY coalesce(name_contract_status, 'nan')) - 1 AS code
    FROM credit_card_balance
)
SELECT sk_id_curr,
    avg(months_balance) AS months_balance,
    nullif(avg(if(isnan(COLUMNS('^amt_.*')), NULL, COLUMNS('^amt_.*'))), 'NaN') AS "\0",
    avg(cnt_drawings) AS cnt_drawings,
    avg(sk_dpd) AS sk_dpd,
    avg(sk_dpd_def) AS sk_dpd_def,
    count(DISTINCT code) AS nunique_status,
    max(code) AS nunique_status2
FROM coded
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
