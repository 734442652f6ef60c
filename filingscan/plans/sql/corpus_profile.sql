WITH k AS (
    SELECT year, CASE WHEN regexp_full_match(regexp_replace(cik, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(cik, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS cik_num, source_pos,
           length(trim(regexp_replace(coalesce(section_7, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) AS mdna, length(trim(regexp_replace(coalesce(section_8, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) AS stmts
    FROM annual_filings
)
SELECT year, count(*) AS n_rows, count(DISTINCT cik_num) AS n_companies,
       count(cik_num) - count(DISTINCT cik_num) AS n_resubmitted,
       count(*) FILTER (WHERE mdna < 200) AS n_no_mdna, count(*) FILTER (WHERE stmts < 200) AS n_no_statements
FROM k GROUP BY ALL
