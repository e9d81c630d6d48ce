SELECT CASE WHEN split = 'test' THEN 'test' WHEN target = 1 THEN 'defaulted' ELSE 'repaid' END
        AS cohort,
    feature_index, feature, count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (isinf(value)) AS n_infinite,
    count(*) FILTER (value = 0) AS n_zero,
    count(*) FILTER (value = -1) AS n_minus_one,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM {{feature_matrix}}
GROUP BY cohort, feature_index, feature
