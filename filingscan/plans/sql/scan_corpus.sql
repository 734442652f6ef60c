SELECT source_pos, filename, cik, regexp_replace(cik, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cik_key, year, section_1, section_1A, section_2, section_7, section_7A, section_8
FROM annual_filings WHERE year IS NOT NULL
