WITH k AS (SELECT CASE WHEN regexp_full_match(regexp_replace(cik, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(cik, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS cik_num, year FROM annual_filings),
per AS (SELECT cik_num, count(*) AS n_rows, count(DISTINCT year) AS n_years, min(year) AS first_year, max(year) AS last_year
        FROM k WHERE cik_num IS NOT NULL GROUP BY ALL),
winners AS (
    SELECT upper(regexp_replace(ticker, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ticker_key, arg_min(cik_str, entry_pos) AS cik
    FROM ticker_directory WHERE ticker IS NOT NULL AND cik_str IS NOT NULL GROUP BY ALL
),
t AS (SELECT cik, list_sort(list_distinct(list(ticker_key))) AS tickers FROM winners GROUP BY ALL)
SELECT p.cik_num, p.n_rows, p.n_years, p.first_year, p.last_year, coalesce(t.tickers, []::VARCHAR[]) AS tickers
FROM per p LEFT JOIN t ON t.cik = p.cik_num
