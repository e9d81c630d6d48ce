SELECT * FROM {{bureau_number_cells}} WHERE value IS DISTINCT FROM 0
