-- By the Mann-Whitney identity, from the sum of the defaulters' mid-ranks.
WITH ranked AS (
    SELECT feature, target = 1 AS defaulted, value,
        rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, value + 0) - 1) / 2 AS mid_rank
    FROM {{application_number_cells}}
    WHERE split = 'train'
)
SELECT feature AS column_name,
    count(value) FILTER (defaulted) AS n_defaulted,
    count(value) FILTER (NOT defaulted) AS n_repaid,
    (sum(mid_rank) FILTER (defaulted AND value IS NOT NULL) - n_defaulted * (n_defaulted + 1) / 2)
        / nullif(n_defaulted * n_repaid, 0) AS auc
FROM ranked
GROUP BY feature
