WITH numbers AS (
    SELECT sk_id_prev, months_balance,
        if(isnan(COLUMNS('^cnt_.*')), NULL, COLUMNS('^cnt_.*')) AS "\0", sk_dpd, sk_dpd_def
    FROM pos_cash_balance
)
SELECT sk_id_prev,
    max(COLUMNS('^(?:months_|cnt_|sk_dpd).*')) AS "max_\0",
    min(COLUMNS('^(?:months_|cnt_|sk_dpd).*')) AS "min_\0"
FROM numbers
GROUP BY sk_id_prev
