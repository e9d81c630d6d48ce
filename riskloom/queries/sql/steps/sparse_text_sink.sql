SELECT row_number() OVER (ORDER BY sk_id_bureau) - 1 AS file_pos,
    sk_id_bureau || ' ' || line AS line
FROM {{format_sparse}}
