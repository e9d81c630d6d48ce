SELECT * REPLACE (printf('%.6f', value)::DOUBLE + 0 AS value) FROM {{feature_matrix}}
