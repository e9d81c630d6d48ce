WITH numbers AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^name_|_type$|^flag_own_car$|^file_pos$'))
    FROM application_train
)
SELECT sk_id_curr, target,
    CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (sk_id_curr, target)))
        THEN COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE END
FROM numbers
