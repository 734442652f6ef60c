WITH req AS (SELECT DISTINCT upper(regexp_replace(company, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS company FROM extraction_requests),
winners AS (
    SELECT upper(regexp_replace(ticker, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ticker_key, arg_min(cik_str, entry_pos) AS cik
    FROM ticker_directory WHERE ticker IS NOT NULL AND cik_str IS NOT NULL GROUP BY ALL
)
SELECT r.company, w.cik, CASE WHEN length(CAST(w.cik AS VARCHAR)) < 10 THEN lpad(CAST(w.cik AS VARCHAR), 10, '0') ELSE CAST(w.cik AS VARCHAR) END AS cik10
FROM req r JOIN winners w ON w.ticker_key = r.company
