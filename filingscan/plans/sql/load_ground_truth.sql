SELECT g.company, g.year, g.variable, g.value FROM ground_truth g
WHERE EXISTS (SELECT 1 FROM extraction_requests r WHERE r.year IS NOT NULL AND upper(regexp_replace(r.company, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = g.company AND r.year = g.year)
