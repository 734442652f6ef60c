WITH k AS (SELECT cik, regexp_replace(cik, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM annual_filings)
SELECT CASE WHEN regexp_full_match(t, '[0-9]+') AND starts_with(t, '0') AND length(t) = 10 THEN 'padded'
            WHEN regexp_full_match(t, '[0-9]+') AND NOT starts_with(t, '0') THEN 'plain'
            WHEN regexp_full_match(t, '[0-9]+') THEN 'partial' ELSE 'other' END AS spelling,
       cik <> t AS spaced, count(*) AS n_rows
FROM k GROUP BY ALL
