WITH sec AS (
    SELECT source_pos, 'section_1' AS section, 0 AS section_pos, section_1 AS raw FROM annual_filings
    UNION ALL SELECT source_pos, 'section_7', 1, section_7 FROM annual_filings
    UNION ALL SELECT source_pos, 'section_7A', 2, section_7A FROM annual_filings
    UNION ALL SELECT source_pos, 'section_8', 3, section_8 FROM annual_filings
),
cleaned AS (
    SELECT source_pos, section, section_pos,
           trim(regexp_replace(coalesce(raw, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS text
    FROM sec
),
kept AS (
    SELECT source_pos, section, section_pos, text, string_split(text, ' ') AS ws
    FROM cleaned WHERE length(text) >= 200
),
windows AS (
    SELECT source_pos, section, section_pos, text, ws, len(ws) AS n,
           unnest(range(0, CASE WHEN len(ws) <= 500 THEN 1 ELSE len(ws) END, 450)) AS st
    FROM kept
),
chunks AS (
    SELECT source_pos, section, section_pos,
           CAST(st // 450 AS INTEGER) AS chunk_idx,
           section || '_' || CAST(st // 450 AS VARCHAR) AS chunk_id,
           CASE WHEN n <= 500 THEN text ELSE array_to_string(ws[st + 1 : st + 500], ' ') END AS text,
           CAST(least(500, n - st) AS INTEGER) AS n_words
    FROM windows
)

SELECT k.source_pos, k.section,
       (SELECT bool_and(c.text = array_to_string(k.ws[c.chunk_idx * 450 + 1 : c.chunk_idx * 450 + c.n_words], ' '))
               AND max(c.chunk_idx * 450 + c.n_words) >= len(k.ws)
          FROM chunks c WHERE c.source_pos = k.source_pos AND c.section = k.section) AS covered,
       (SELECT string_split(c.text, ' ')[1] = k.ws[1] FROM chunks c
          WHERE c.source_pos = k.source_pos AND c.section = k.section AND c.chunk_idx = 0) AS first_words_ok,
       (SELECT max(c.n_words) FROM chunks c WHERE c.source_pos = k.source_pos AND c.section = k.section) AS max_chunk_words
FROM kept k
