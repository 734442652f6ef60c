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
firsts AS (SELECT company, year, min(source_pos) AS source_pos FROM selected GROUP BY ALL)
SELECT s.company, s.year, s.source_pos, a.cik, a.filename, a.section_1, a.section_1A, a.section_2, a.section_7, a.section_7A, a.section_8
FROM selected s JOIN annual_filings a ON a.source_pos = s.source_pos
