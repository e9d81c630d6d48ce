-- One row per external loan and numeric column other than the ids, with NaN as NULL.
WITH listed AS (
    SELECT sk_id_bureau, [unpack(COLUMNS('^(days|credit_day|cnt|amt)_')::DOUBLE)] AS cells
    FROM bureau
)
SELECT sk_id_bureau, (generate_subscripts(cells, 1) - 1)::INT AS feature_index,
    nullif(unnest(cells), 'NaN') AS value
FROM listed
