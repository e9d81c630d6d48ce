-- The payments that name an applicant, with NaN as NULL.
SELECT * REPLACE (
    if(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment,
    if(isnan(amt_payment), NULL, amt_payment) AS amt_payment
)
FROM installments_payments
WHERE sk_id_curr IS NOT NULL
