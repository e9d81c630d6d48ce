SELECT sk_id_curr, COLUMNS('^name_|_type$|^flag_own_car$') FROM application_train
