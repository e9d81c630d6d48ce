SELECT row_number() OVER (ORDER BY split DESC, row_pos) - 1 AS stack_pos,
    split, row_pos, sk_id_curr, target, name_income_type,
    if(isnan(amt_income_total), NULL, amt_income_total) AS amt_income_total,
    if(isnan(web_score), NULL, web_score) AS web_score,
    if(isnan(branch_score), NULL, branch_score) AS branch_score
FROM {{stacked_applications}}
