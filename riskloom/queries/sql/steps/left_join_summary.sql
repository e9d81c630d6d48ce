SELECT sk_id_prev, if(isnan(amt_credit), NULL, amt_credit) AS amt_credit, total_paid
FROM previous_application LEFT JOIN {{group_sum}} USING (sk_id_prev)
