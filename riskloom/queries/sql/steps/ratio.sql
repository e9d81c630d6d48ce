SELECT sk_id_prev, nullif(amt_credit / (amt_application + 0), 'NaN') AS granted_to_asked
FROM previous_application
