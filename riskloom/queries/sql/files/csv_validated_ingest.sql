WITH judged AS (
    SELECT *,
        CASE
            WHEN len(fields) IS DISTINCT FROM 12 THEN 'malformed'
            WHEN list_bool_or(
                [fields[i] IS NOT NULL AND longs[i] IS NULL FOR i IN [1, 2, 5, 10]]
                || [fields[i] IS NOT NULL AND doubles[i] IS NULL FOR i IN [6, 7, 8, 9, 11]]
            ) THEN 'bad_number'
            WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_id'
        END AS reject_reason
    FROM {{delivery_fields}}
    WHERE NOT starts_with(line, 'SK_ID_BUREAU')
), accepted AS (
    SELECT file_pos, longs[1] AS sk_id_bureau, longs[2] AS sk_id_curr,
        fields[3] AS credit_active, fields[4] AS credit_type,
        longs[5] AS days_credit, doubles[6] AS days_credit_enddate,
        doubles[7] AS amt_credit_sum, doubles[8] AS amt_credit_sum_debt,
        doubles[9] AS amt_credit_sum_overdue, longs[10] AS cnt_credit_prolong,
        doubles[11] AS amt_fee, fields[12] AS remark
    FROM judged
    WHERE reject_reason IS NULL
)
SELECT file_pos, accepted.* EXCLUDE (file_pos), reject_reason
FROM judged LEFT JOIN accepted USING (file_pos)
