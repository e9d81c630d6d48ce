-- One row per earlier application and numeric column other than the ids, with NaN as NULL.
WITH listed AS (
    SELECT sk_id_prev, sk_id_curr,
        [unpack(alias(COLUMNS('^(amt|rate|days|cnt)_')))] AS names,
        [unpack(COLUMNS('^(amt|rate|days|cnt)_')::DOUBLE)] AS cells
    FROM previous_application
)
SELECT sk_id_prev, sk_id_curr,
    generate_subscripts(names, 1) - 1 AS place,
    unnest(names) AS feature,
    nullif(unnest(cells), 'NaN') AS value
FROM listed
