WITH parsed AS (
    SELECT row_number() OVER (ORDER BY file_pos) - 1 AS row_pos, file_pos,
        [
            CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(field AS DOUBLE) END
            FOR field IN string_split(line, ',')
        ] AS numbers
    FROM prediction_lines
    WHERE line <> ''
)
SELECT row_pos, file_pos, numbers[1] AS p_repay, numbers[2] AS p_default,
    coalesce(
        p_repay BETWEEN 0 AND 1 AND p_default BETWEEN 0 AND 1
            AND abs(p_repay + p_default - 1) <= 1e-6,
        false
    ) AS is_valid
FROM parsed
