WITH flagged AS (
    SELECT target,
        COLUMNS(* EXCLUDE (target)) IS NULL
            OR (typeof(COLUMNS(* EXCLUDE (target))) = 'DOUBLE'
                AND COLUMNS(* EXCLUDE (target))::VARCHAR LIKE '%nan')
    FROM application_train
)
SELECT target, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
    n_missing / n_rows AS null_share
FROM (UNPIVOT flagged ON COLUMNS(* EXCLUDE (target)) INTO NAME column_name VALUE missing)
GROUP BY target, column_name
