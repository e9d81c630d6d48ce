SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
    THEN COLUMNS(*) END
FROM application_test
