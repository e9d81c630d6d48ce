SELECT split, sk_id_curr, -days_birth AS age_days FROM {{stacked_applications}}
