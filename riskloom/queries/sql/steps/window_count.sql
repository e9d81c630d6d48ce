SELECT sk_id_prev, sk_id_curr, count(*) OVER (PARTITION BY sk_id_curr) AS nb_app
FROM previous_application
