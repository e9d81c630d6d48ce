SELECT split, row_pos, sk_id_curr,
    concat(
        target || ' ',
        string_agg(printf('%d:%.6f', place, coalesce(value, -1)), ' ' ORDER BY place)
            FILTER (value IS DISTINCT FROM 0)
    ) AS line
FROM {{application_number_cells}}
GROUP BY split, row_pos, sk_id_curr, target
