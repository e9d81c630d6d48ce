WITH cells AS (
    SELECT *, dense_rank() OVER (ORDER BY sk_id_prev) - 1 AS row_pos FROM {{previous_number_cells}}
)
SELECT row_number() OVER (ORDER BY row_pos, place) - 1 AS entry_pos,
    row_pos, sk_id_prev, place::INT AS feature_index, value
FROM cells
WHERE value IS DISTINCT FROM 0
