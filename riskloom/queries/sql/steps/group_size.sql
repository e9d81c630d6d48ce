SELECT sk_id_bureau, count(*) AS n_reports FROM bureau_balance GROUP BY sk_id_bureau
