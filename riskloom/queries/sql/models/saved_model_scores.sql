SELECT sk_id_curr, model_id, n_filled, p_default FROM {{stored_model_scores}} WHERE split = 'test'
