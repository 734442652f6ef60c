WITH g AS (
    SELECT upper(regexp_replace(ticker, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ticker_key, count(*) AS n_entries, arg_min(cik_str, entry_pos) AS winning_cik,
           list_distinct(list(cik_str)) AS ciks
    FROM ticker_directory WHERE ticker IS NOT NULL AND cik_str IS NOT NULL GROUP BY ALL
)
SELECT ticker_key, n_entries, winning_cik, list_sort(list_filter(ciks, lambda c: c <> winning_cik)) AS other_ciks
FROM g WHERE len(ciks) >= 2
