SELECT row_pos, sk_id_curr, p_default AS target
FROM (SELECT row_pos, sk_id_curr FROM {{stacked_applications}} WHERE split = 'test')
FULL JOIN {{prediction_file_scan}} USING (row_pos)
