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
,
kw AS (SELECT DISTINCT variable, sections, unnest(keywords) AS keyword FROM variable_specs WHERE keywords IS NOT NULL),
hits AS (
    SELECT k.variable, k.keyword, c.source_pos,
           (k.sections IS NULL OR len(k.sections) = 0 OR list_contains(k.sections, c.section)) AS in_scope
    FROM kw k JOIN chunks c ON contains(lower(c.text), k.keyword)
)
SELECT k.variable, k.keyword, count(h.source_pos) AS n_chunks, count(h.source_pos) FILTER (WHERE h.in_scope) AS n_in_scope,
       count(DISTINCT h.source_pos) AS n_filings
FROM (SELECT DISTINCT variable, keyword FROM kw) k
LEFT JOIN hits h ON h.variable = k.variable AND h.keyword = k.keyword GROUP BY ALL
