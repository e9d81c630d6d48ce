WITH decided AS (
    SELECT sk_id_curr, name_contract_status AS decision, days_decision,
        if(isnan(amt_application), NULL, amt_application) AS asked
    FROM previous_application
)
SELECT sk_id_curr, count(*) AS nb_app,
    nullif(count(*) FILTER (decision = 'Approved'), 0) AS n_approved,
    nullif(count(*) FILTER (decision = 'Declined'), 0) AS n_declined,
    nullif(count(*) FILTER (decision = 'Withdrawn'), 0) AS n_withdrawn,
    nullif(count(*) FILTER (decision = 'Lapsed'), 0) AS n_lapsed,
    nullif(avg(asked) FILTER (decision = 'Approved'), 'NaN') AS approved_mean_application,
    nullif(avg(asked) FILTER (decision = 'Declined'), 'NaN') AS declined_mean_application,
    max(days_decision) FILTER (decision = 'Approved') AS approved_last_day,
    max(days_decision) FILTER (decision = 'Declined') AS declined_last_day
FROM decided
GROUP BY sk_id_curr
