WITH c AS (
    SELECT upper(regexp_replace(company, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS company, count(DISTINCT request_id) AS n_requests, count(DISTINCT year) AS n_years
    FROM extraction_requests GROUP BY ALL
),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, company ASC) AS INTEGER) AS rank, company, n_requests, n_years FROM c)
SELECT rank, company, n_requests, n_years FROM r WHERE rank <= 10
