SELECT sk_id_prev, avg(months_balance) AS mean_months_balance,
    nullif(avg(if(isnan(COLUMNS('^amt_.*')), NULL, COLUMNS('^amt_.*'))), 'NaN') AS "mean_\0",
    avg(COLUMNS('^(?:cnt_|sk_dpd).*')) AS "mean_\0"
FROM credit_card_balance
GROUP BY sk_id_prev
