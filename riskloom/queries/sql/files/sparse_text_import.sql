WITH lines AS (
    SELECT 'train' AS split, * FROM sparse_train_lines
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM sparse_test_lines
), cut AS (
    SELECT split, row_number() OVER (PARTITION BY split ORDER BY file_pos) - 1 AS row_pos,
        string_split(rtrim(line, ' ' || chr(13)), ' ') AS words,
        if(split = 'train' OR words = [''], words[2:], words) AS tokens,
        [try_cast(split_part(token, ':', 1) AS INT) FOR token IN tokens] AS indices
    FROM lines
), judged AS (
    SELECT *, CASE
        WHEN split = 'train' AND NOT regexp_full_match(words[1], '[0-9]{1,9}') THEN 'bad_label'
        WHEN false IN [
            regexp_full_match(token, '[0-9]{1,9}:-?(inf|[0-9]+\.[0-9]{6})') FOR token IN tokens
        ] THEN 'bad_entry'
        WHEN indices <> list_sort(list_distinct(indices)) THEN 'bad_order'
    END AS reject_reason,
    reject_reason IS NULL AND len(tokens) > 0 AS filled
    FROM cut
), entries AS (
    SELECT split, row_pos, reject_reason, words[1] AS first_word,
        unnest(if(filled, range(1, len(tokens) + 1), [0]))::INT AS entry_no,
        unnest(if(filled, tokens, [NULL])) AS token
    FROM judged
)
SELECT split, row_pos, entry_no,
    if(split = 'train' AND reject_reason IS NULL, try_cast(first_word AS INT), NULL) AS label,
    split_part(token, ':', 1)::INT AS feature_index, split_part(token, ':', 2)::DOUBLE AS value,
    reject_reason
FROM entries
