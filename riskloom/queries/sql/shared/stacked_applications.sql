-- Both application tables, each row with its place in its own file.
SELECT *, row_number() OVER (PARTITION BY split ORDER BY file_pos, sk_id_curr) - 1 AS row_pos
FROM (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
)
