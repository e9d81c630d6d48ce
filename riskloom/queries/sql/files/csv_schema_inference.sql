WITH lines AS {{delivery_fields}},
header AS (SELECT line, texts AS names FROM lines ORDER BY file_pos LIMIT 1),
cells AS (
    SELECT fields, longs, doubles,
        generate_subscripts(names, 1) AS place, unnest(names) AS column_name
    FROM lines JOIN header ON lines.line <> header.line AND len(fields) <= len(names)
)
SELECT (place - 1)::INT AS ordinal, column_name,
    count(fields[place]) AS n_present,
    count(*) - n_present AS n_missing,
    CASE
        WHEN n_present > 0 AND count(longs[place]) = n_present THEN 'long'
        WHEN count(doubles[place]) = n_present THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY place, column_name
