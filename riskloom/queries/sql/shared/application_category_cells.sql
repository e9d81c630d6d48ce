-- One row per application and category column.
WITH listed AS (
    SELECT split, sk_id_curr, target,
        [unpack(alias(COLUMNS('^name_|_type$|^flag_own_car$')))] AS names,
        [unpack(COLUMNS('^name_|_type$|^flag_own_car$'))] AS cells
    FROM {{stacked_applications}}
)
SELECT split, sk_id_curr, target,
    generate_subscripts(names, 1) AS place, unnest(names) AS column_name, unnest(cells) AS value
FROM listed
