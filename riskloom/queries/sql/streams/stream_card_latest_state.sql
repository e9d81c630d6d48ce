WITH records AS (
    SELECT sk_id_prev, sk_id_curr, months_balance, received_at,
        if(isnan(amt_balance), NULL, amt_balance) AS amt_balance,
        if(isnan(amt_credit_limit), NULL, amt_credit_limit) AS amt_credit_limit,
        sk_dpd,
        count(DISTINCT coalesce(name_contract_status, 'nan')) OVER (PARTITION BY sk_id_prev)
            AS nunique_status
    FROM credit_card_balance
)
SELECT *
FROM records
QUALIFY row_number() OVER (
    PARTITION BY sk_id_prev
    ORDER BY months_balance DESC, received_at DESC, amt_balance DESC NULLS LAST,
        amt_credit_limit DESC NULLS LAST, sk_dpd DESC NULLS LAST, sk_id_curr DESC NULLS LAST
) = 1
