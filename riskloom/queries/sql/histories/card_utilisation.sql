WITH records AS (
    SELECT sk_id_curr, sk_id_prev,
        if(isnan(amt_balance), NULL, amt_balance) AS balance,
        if(isnan(amt_credit_limit), NULL, amt_credit_limit) AS card_limit,
        nullif(balance / (card_limit + 0), 'NaN') AS used
    FROM credit_card_balance
    WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS n_cards, count(*) AS n_rows,
    count(*) FILTER (isinf(used)) AS n_infinite,
    avg(used) FILTER (isfinite(used)) AS mean_utilisation,
    max(used) FILTER (isfinite(used)) AS max_utilisation,
    avg((used > 1)::INT) AS over_limit_share,
    nullif(sum(coalesce(balance, 0)) / sum(coalesce(card_limit, 0)), 'NaN') AS overall_utilisation
FROM records
GROUP BY sk_id_curr
