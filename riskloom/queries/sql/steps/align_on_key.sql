SELECT * FROM {{group_mean}} LEFT JOIN {{group_count}} USING (sk_id_prev)
