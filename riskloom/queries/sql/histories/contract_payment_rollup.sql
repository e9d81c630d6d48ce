WITH contracts AS (
    SELECT sk_id_curr, sk_id_prev,
        count(DISTINCT num_instalment_number) AS instalments,
        count(DISTINCT num_instalment_version) AS versions,
        sum(coalesce(amt_payment, 0)) AS paid,
        max(days_instalment) - min(days_instalment) AS span
    FROM {{owned_payments}}
    GROUP BY sk_id_curr, sk_id_prev
)
SELECT contracts.sk_id_curr, count(*) AS n_contracts,
    count(*) FILTER (granted.sk_id_prev IS NULL) AS n_unknown_contracts,
    avg(instalments) AS mean_instalments,
    max(versions) AS max_versions,
    nullif(avg(paid), 'NaN') AS mean_paid,
    avg(span) AS mean_span_days,
    nullif(avg(paid / amt_credit) FILTER (if(isnan(amt_credit), NULL, amt_credit) > 0), 'NaN')
        AS mean_paid_to_credit
FROM contracts
LEFT JOIN previous_application AS granted ON granted.sk_id_prev = contracts.sk_id_prev
GROUP BY contracts.sk_id_curr
