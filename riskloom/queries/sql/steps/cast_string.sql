SELECT sk_id_prev, coalesce(cnt_payment::VARCHAR, 'nan') AS term FROM previous_application
