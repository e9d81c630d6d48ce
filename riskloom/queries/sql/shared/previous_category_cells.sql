-- One row per earlier application and category column.
WITH listed AS (
    SELECT sk_id_prev, sk_id_curr,
        [unpack(alias(COLUMNS('^(name|code|channel)_')))] AS names,
        [unpack(COLUMNS('^(name|code|channel)_'))] AS cells
    FROM previous_application
)
SELECT sk_id_prev, sk_id_curr,
    generate_subscripts(names, 1) AS place, unnest(names) AS column_name, unnest(cells) AS value
FROM listed
