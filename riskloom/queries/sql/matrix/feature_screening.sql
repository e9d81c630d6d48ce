WITH ranked AS (
    SELECT *,
        count(value) FILTER (split = 'train') OVER (PARTITION BY feature_index) AS n,
        count(value) FILTER (split = 'train') OVER (PARTITION BY feature_index, value) AS equal,
        count(value) FILTER (split = 'train') OVER (PARTITION BY feature_index ORDER BY value)
            AS at_most
    FROM {{rounded_matrix_cells}}
), bins AS (
    SELECT feature_index, feature,
        count(*) FILTER (split = 'train' AND target = 1) AS bad,
        count(*) FILTER (split = 'train' AND target <> 1) AS good,
        count(*) FILTER (split = 'train') AS train,
        count(*) FILTER (split = 'test') AS test
    FROM ranked
    GROUP BY feature_index, feature,
        if(value IS NULL, NULL, least(5 * (2 * at_most - equal) // n, 9))
), shares AS (
    SELECT feature_index, feature,
        (2 * COLUMNS('^(bad|good|train|test)$') + 1)
            / (2 * nullif(sum(COLUMNS('^(bad|good|train|test)$')) OVER own, 0) + count(*) OVER own)
    FROM bins
    WINDOW own AS (PARTITION BY feature_index)
)
SELECT feature_index, feature, count(*)::INT AS n_bins,
    sum((bad - good) * ln(bad / good)) AS information_value,
    sum((test - train) * ln(test / train)) AS stability_index
FROM shares
GROUP BY feature_index, feature
