SELECT row_pos, sk_id_curr, if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
    p_repay, p_default
FROM (SELECT * FROM {{stacked_applications}} WHERE split = 'test')
FULL JOIN {{prediction_file_scan}} USING (row_pos)
