-- One row per applicant and feature of the seven history blocks, under its name before any suffix.
WITH payments AS {{payments_rollup}},
listed AS (
    SELECT sk_id_curr, 4 AS block_number,
        [unpack(alias(COLUMNS(* EXCLUDE (sk_id_curr))))] AS names,
        [unpack(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE)] AS cells
    FROM {{pos_cash_rollup}}
    UNION ALL
    SELECT sk_id_curr, 5,
        [unpack(alias(COLUMNS(* EXCLUDE (sk_id_curr))))],
        [unpack(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE)]
    FROM {{credit_card_rollup}}
    UNION ALL
    SELECT sk_id_curr, 6, [unpack(alias(COLUMNS('^mean_')))], [unpack(COLUMNS('^mean_'))]
    FROM payments
    UNION ALL
    SELECT sk_id_curr, 7, [unpack(alias(COLUMNS('^max_')))], [unpack(COLUMNS('^max_')::DOUBLE)]
    FROM payments
    UNION ALL
    SELECT sk_id_curr, 8, [unpack(alias(COLUMNS('^min_')))], [unpack(COLUMNS('^min_')::DOUBLE)]
    FROM payments
)
SELECT sk_id_curr, 2 AS block_number, ordinal AS place, feature, value
FROM {{previous_application_rollup}}
UNION ALL
SELECT sk_id_curr, 3, ordinal, feature, value FROM {{bureau_rollup}}
UNION ALL
SELECT sk_id_curr, block_number, generate_subscripts(names, 1) - 1,
    regexp_replace(unnest(names), '^(mean|max|min)_', ''), unnest(cells)
FROM listed
