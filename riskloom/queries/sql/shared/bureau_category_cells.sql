-- One row per external loan and category column.
SELECT sk_id_bureau, sk_id_curr,
    unnest([1, 2, 3]) AS place,
    unnest(['credit_active', 'credit_currency', 'credit_type']) AS column_name,
    unnest([credit_active, credit_currency, credit_type]) AS value
FROM bureau
