WITH delivered AS (
    SELECT * EXCLUDE (file_pos, amt_fee, remark, reject_reason)
    FROM {{csv_validated_ingest}}
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY file_pos DESC) = 1
), merged AS (
    SELECT *, 'kept' AS merge_action FROM bureau ANTI JOIN delivered USING (sk_id_bureau)
    UNION ALL BY NAME
    SELECT delivered.*, credit_currency, credit_day_overdue, days_enddate_fact,
        amt_credit_sum_limit, amt_annuity,
        if(bureau.sk_id_bureau IS NULL, 'inserted', 'updated') AS merge_action
    FROM delivered LEFT JOIN bureau ON bureau.sk_id_bureau = delivered.sk_id_bureau
)
SELECT * REPLACE (
    if(isnan(days_credit_enddate), NULL, days_credit_enddate) AS days_credit_enddate,
    if(isnan(days_enddate_fact), NULL, days_enddate_fact) AS days_enddate_fact,
    if(isnan(amt_credit_sum), NULL, amt_credit_sum) AS amt_credit_sum,
    if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt) AS amt_credit_sum_debt,
    if(isnan(amt_credit_sum_limit), NULL, amt_credit_sum_limit) AS amt_credit_sum_limit,
    if(isnan(amt_credit_sum_overdue), NULL, amt_credit_sum_overdue) AS amt_credit_sum_overdue,
    if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity
)
FROM merged
