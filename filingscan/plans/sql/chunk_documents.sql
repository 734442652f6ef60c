WITH kept AS (
    SELECT doc_id, trim(regexp_replace(coalesce(text, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS text FROM documents
),
k2 AS (SELECT doc_id, text, string_split(text, ' ') AS ws FROM kept WHERE length(text) >= 200),
windows AS (SELECT doc_id, text, ws, len(ws) AS n, unnest(range(0, CASE WHEN len(ws) <= 500 THEN 1 ELSE len(ws) END, 450)) AS st FROM k2)
SELECT doc_id, CAST(st // 450 AS INTEGER) AS chunk_idx,
       CASE WHEN n <= 500 THEN text ELSE array_to_string(ws[st + 1 : st + 500], ' ') END AS text,
       CAST(least(500, n - st) AS INTEGER) AS n_words
FROM windows
