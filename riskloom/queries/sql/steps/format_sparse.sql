SELECT sk_id_bureau,
    concat(
        string_agg(printf('%d:%.6f', feature_index, coalesce(value, -1)), ' '
            ORDER BY feature_index) FILTER (value IS DISTINCT FROM 0)
    ) AS line
FROM {{bureau_number_cells}}
GROUP BY sk_id_bureau
