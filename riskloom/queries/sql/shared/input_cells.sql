-- Every cell of the eight tables as text, with the place and the type of its column.
WITH cells AS (
    SELECT 'application_train' AS table_name, [unpack(alias(COLUMNS(*)))] AS names,
        [unpack(typeof(COLUMNS(*)))] AS types, [unpack(COLUMNS(*)::VARCHAR)] AS texts
    FROM application_train
    UNION ALL
    SELECT 'application_test', [unpack(alias(COLUMNS(*)))],
        [unpack(typeof(COLUMNS(*)))], [unpack(COLUMNS(*)::VARCHAR)]
    FROM application_test
    UNION ALL
    SELECT 'bureau', [unpack(alias(COLUMNS(*)))],
        [unpack(typeof(COLUMNS(*)))], [unpack(COLUMNS(*)::VARCHAR)]
    FROM bureau
    UNION ALL
    SELECT 'bureau_balance', [unpack(alias(COLUMNS(*)))],
        [unpack(typeof(COLUMNS(*)))], [unpack(COLUMNS(*)::VARCHAR)]
    FROM bureau_balance
    UNION ALL
    SELECT 'previous_application', [unpack(alias(COLUMNS(*)))],
        [unpack(typeof(COLUMNS(*)))], [unpack(COLUMNS(*)::VARCHAR)]
    FROM previous_application
    UNION ALL
    SELECT 'pos_cash_balance', [unpack(alias(COLUMNS(*)))],
        [unpack(typeof(COLUMNS(*)))], [unpack(COLUMNS(*)::VARCHAR)]
    FROM pos_cash_balance
    UNION ALL
    SELECT 'credit_card_balance', [unpack(alias(COLUMNS(*)))],
        [unpack(typeof(COLUMNS(*)))], [unpack(COLUMNS(*)::VARCHAR)]
    FROM credit_card_balance
    UNION ALL
    SELECT 'installments_payments', [unpack(alias(COLUMNS(*)))],
        [unpack(typeof(COLUMNS(*)))], [unpack(COLUMNS(*)::VARCHAR)]
    FROM installments_payments
)
SELECT table_name, (generate_subscripts(names, 1) - 1)::INT AS ordinal,
    unnest(names) AS column_name, unnest(types) AS column_type, unnest(texts) AS text
FROM cells
