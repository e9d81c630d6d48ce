WITH listed AS (
    SELECT sk_id_prev, months_balance, [unpack(COLUMNS('^(?:amt_|cnt_|sk_dpd)')::DOUBLE)] AS cells
    FROM credit_card_balance
), written AS (
    SELECT *,
        [
            printf('%d=%.6f', i - 1, if(NOT isnan(cells[i]), cells[i], -1))
            FOR i IN range(1, 10) IF cells[i] IS DISTINCT FROM 0
        ] AS entries
    FROM listed
)
SELECT sk_id_prev, months_balance, concat(sk_id_prev, ',', array_to_string(entries, ',')) AS line
FROM written
