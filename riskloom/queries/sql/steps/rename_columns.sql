SELECT sk_id_curr AS "SK_ID_CURR", target AS "TARGET" FROM application_train
