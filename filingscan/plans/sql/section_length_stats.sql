SELECT 'section_1' AS section, count(*) FILTER (WHERE section_1 IS NULL) AS n_null,
       count(*) FILTER (WHERE section_1 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_1, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0) AS n_empty,
       count(*) FILTER (WHERE section_1 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_1, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 0 AND length(trim(regexp_replace(coalesce(section_1, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) < 200) AS n_short,
       CAST(max(length(section_1)) AS BIGINT) AS max_chars,
       CAST(coalesce(sum(CASE WHEN section_1 IS NULL OR length(trim(regexp_replace(coalesce(section_1, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0 THEN 0 ELSE len(string_split(trim(regexp_replace(coalesce(section_1, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), ' ')) END), 0) AS BIGINT) AS total_words,
       count(*) FILTER (WHERE section_1 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_1, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 100000) AS n_long
FROM annual_filings
UNION ALL
SELECT 'section_1A' AS section, count(*) FILTER (WHERE section_1A IS NULL) AS n_null,
       count(*) FILTER (WHERE section_1A IS NOT NULL AND length(trim(regexp_replace(coalesce(section_1A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0) AS n_empty,
       count(*) FILTER (WHERE section_1A IS NOT NULL AND length(trim(regexp_replace(coalesce(section_1A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 0 AND length(trim(regexp_replace(coalesce(section_1A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) < 200) AS n_short,
       CAST(max(length(section_1A)) AS BIGINT) AS max_chars,
       CAST(coalesce(sum(CASE WHEN section_1A IS NULL OR length(trim(regexp_replace(coalesce(section_1A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0 THEN 0 ELSE len(string_split(trim(regexp_replace(coalesce(section_1A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), ' ')) END), 0) AS BIGINT) AS total_words,
       count(*) FILTER (WHERE section_1A IS NOT NULL AND length(trim(regexp_replace(coalesce(section_1A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 100000) AS n_long
FROM annual_filings
UNION ALL
SELECT 'section_2' AS section, count(*) FILTER (WHERE section_2 IS NULL) AS n_null,
       count(*) FILTER (WHERE section_2 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_2, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0) AS n_empty,
       count(*) FILTER (WHERE section_2 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_2, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 0 AND length(trim(regexp_replace(coalesce(section_2, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) < 200) AS n_short,
       CAST(max(length(section_2)) AS BIGINT) AS max_chars,
       CAST(coalesce(sum(CASE WHEN section_2 IS NULL OR length(trim(regexp_replace(coalesce(section_2, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0 THEN 0 ELSE len(string_split(trim(regexp_replace(coalesce(section_2, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), ' ')) END), 0) AS BIGINT) AS total_words,
       count(*) FILTER (WHERE section_2 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_2, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 100000) AS n_long
FROM annual_filings
UNION ALL
SELECT 'section_7' AS section, count(*) FILTER (WHERE section_7 IS NULL) AS n_null,
       count(*) FILTER (WHERE section_7 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_7, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0) AS n_empty,
       count(*) FILTER (WHERE section_7 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_7, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 0 AND length(trim(regexp_replace(coalesce(section_7, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) < 200) AS n_short,
       CAST(max(length(section_7)) AS BIGINT) AS max_chars,
       CAST(coalesce(sum(CASE WHEN section_7 IS NULL OR length(trim(regexp_replace(coalesce(section_7, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0 THEN 0 ELSE len(string_split(trim(regexp_replace(coalesce(section_7, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), ' ')) END), 0) AS BIGINT) AS total_words,
       count(*) FILTER (WHERE section_7 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_7, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 100000) AS n_long
FROM annual_filings
UNION ALL
SELECT 'section_7A' AS section, count(*) FILTER (WHERE section_7A IS NULL) AS n_null,
       count(*) FILTER (WHERE section_7A IS NOT NULL AND length(trim(regexp_replace(coalesce(section_7A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0) AS n_empty,
       count(*) FILTER (WHERE section_7A IS NOT NULL AND length(trim(regexp_replace(coalesce(section_7A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 0 AND length(trim(regexp_replace(coalesce(section_7A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) < 200) AS n_short,
       CAST(max(length(section_7A)) AS BIGINT) AS max_chars,
       CAST(coalesce(sum(CASE WHEN section_7A IS NULL OR length(trim(regexp_replace(coalesce(section_7A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0 THEN 0 ELSE len(string_split(trim(regexp_replace(coalesce(section_7A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), ' ')) END), 0) AS BIGINT) AS total_words,
       count(*) FILTER (WHERE section_7A IS NOT NULL AND length(trim(regexp_replace(coalesce(section_7A, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 100000) AS n_long
FROM annual_filings
UNION ALL
SELECT 'section_8' AS section, count(*) FILTER (WHERE section_8 IS NULL) AS n_null,
       count(*) FILTER (WHERE section_8 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_8, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0) AS n_empty,
       count(*) FILTER (WHERE section_8 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_8, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 0 AND length(trim(regexp_replace(coalesce(section_8, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) < 200) AS n_short,
       CAST(max(length(section_8)) AS BIGINT) AS max_chars,
       CAST(coalesce(sum(CASE WHEN section_8 IS NULL OR length(trim(regexp_replace(coalesce(section_8, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0 THEN 0 ELSE len(string_split(trim(regexp_replace(coalesce(section_8, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), ' ')) END), 0) AS BIGINT) AS total_words,
       count(*) FILTER (WHERE section_8 IS NOT NULL AND length(trim(regexp_replace(coalesce(section_8, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) > 100000) AS n_long
FROM annual_filings
