SELECT upper(regexp_replace(company, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS company, year, count(DISTINCT request_id) AS n_requests,
       timezone('UTC', min(requested_at)) AS first_requested_at, timezone('UTC', max(requested_at)) AS last_requested_at,
       coalesce(list_sort(list_distinct(list(filing_type) FILTER (WHERE filing_type IS NOT NULL))), []::VARCHAR[]) AS filing_types
FROM extraction_requests WHERE year IS NOT NULL GROUP BY ALL
