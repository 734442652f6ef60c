WITH req AS (
    SELECT DISTINCT upper(regexp_replace(company, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS company, year FROM extraction_requests WHERE year IS NOT NULL
),
winners AS (
    SELECT upper(regexp_replace(ticker, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ticker_key, arg_min(cik_str, entry_pos) AS cik
    FROM ticker_directory WHERE ticker IS NOT NULL AND cik_str IS NOT NULL GROUP BY ALL
),
resolved AS (SELECT r.company, r.year, w.cik FROM req r JOIN winners w ON w.ticker_key = r.company),
forms AS (
    SELECT company, year, 'padded' AS spelling, CASE WHEN length(CAST(cik AS VARCHAR)) < 10 THEN lpad(CAST(cik AS VARCHAR), 10, '0') ELSE CAST(cik AS VARCHAR) END AS cik_text, 0 AS priority FROM resolved
    UNION ALL
    SELECT company, year, 'plain', CAST(cik AS VARCHAR), 1 FROM resolved WHERE length(CAST(cik AS VARCHAR)) < 10
),
cand AS (
    SELECT f.company, f.year, a.source_pos, f.spelling, f.priority
    FROM annual_filings a JOIN forms f ON f.year = a.year AND f.cik_text = regexp_replace(a.cik, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
),
selected AS (
    SELECT company, year, source_pos, spelling FROM cand
    WHERE priority = (SELECT min(priority) FROM cand c2 WHERE c2.company = cand.company AND c2.year = cand.year)
),
firsts AS (SELECT company, year, min(source_pos) AS source_pos FROM selected GROUP BY ALL),
sec AS (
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
pairs AS (
    SELECT c.source_pos, c.section, c.section_pos, c.chunk_idx, c.chunk_id, c.text, s.variable,
           CASE WHEN s.sections IS NOT NULL AND len(s.sections) > 0 AND list_contains(s.sections, c.section)
                THEN 1 ELSE 0 END AS in_s,
           CASE WHEN len(list_filter(coalesce(s.keywords, []::VARCHAR[]), lambda k: contains(lower(c.text), k))) > 0
                THEN 1 ELSE 0 END AS has_k
    FROM chunks c CROSS JOIN variable_specs s
),
flagged AS (
    SELECT *, max(in_s) OVER (PARTITION BY source_pos, variable) AS scoped FROM pairs
),
scope_pool AS (SELECT * FROM flagged WHERE in_s = scoped),
keyworded AS (
    SELECT *, max(has_k) OVER (PARTITION BY source_pos, variable) AS kmax FROM scope_pool
),
pool AS (
    SELECT source_pos, variable, chunk_id, section_pos, chunk_idx, text, scoped = 1 AS scoped,
           CAST(scoped * 2 + kmax AS INTEGER) AS tier
    FROM keyworded WHERE has_k = kmax
)

SELECT f.company, f.year, p.chunk_id, count(*) AS n_variables, max(p.tier) AS max_tier
FROM firsts f JOIN pool p ON p.source_pos = f.source_pos GROUP BY ALL
