SELECT sk_id_bureau, end_day AS days_credit_enddate, coalesce(end_day > 0, false)::INT AS ends_later
FROM (SELECT *, if(isnan(days_credit_enddate), NULL, days_credit_enddate) AS end_day FROM bureau)
