WITH scored AS (
    SELECT round(p_default, 9) AS score, (target = 1)::INT AS bad
    FROM {{stored_model_scores}}
    WHERE split = 'train'
), ranked AS (
    SELECT *,
        1 + 10 * (rank() OVER (ORDER BY score DESC) - 1) // count(*) OVER () AS decile,
        sum(bad) OVER (ORDER BY score) / nullif(sum(bad) OVER (), 0) AS bad_share,
        sum(1 - bad) OVER (ORDER BY score) / nullif(sum(1 - bad) OVER (), 0) AS good_share,
        sum(1 - bad) OVER (PARTITION BY score) / nullif(sum(1 - bad) OVER (), 0) AS tied_share
    FROM scored
)
SELECT decile::INT AS decile, count(*) AS n_applicants, sum(bad)::BIGINT AS n_defaults,
    avg(score) AS mean_score, avg(bad) AS default_rate,
    sum(sum(bad)) OVER (ORDER BY decile) / nullif(sum(sum(bad)) OVER (), 0) AS captured_share,
    (SELECT avg(good_share - tied_share / 2) FROM ranked WHERE bad = 1) AS auc,
    (SELECT max(abs(bad_share - good_share)) FROM ranked) AS ks
FROM ranked
GROUP BY decile
