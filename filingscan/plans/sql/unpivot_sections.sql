SELECT source_pos, 'section_1' AS section, 0 AS section_pos, section_1 AS text FROM annual_filings
UNION ALL SELECT source_pos, 'section_7', 1, section_7 FROM annual_filings
UNION ALL SELECT source_pos, 'section_7A', 2, section_7A FROM annual_filings
UNION ALL SELECT source_pos, 'section_8', 3, section_8 FROM annual_filings
