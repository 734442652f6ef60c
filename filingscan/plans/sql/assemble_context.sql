WITH sec AS (
    SELECT source_pos, 'section_1' AS section, 0 AS section_pos, section_1 AS raw FROM annual_filings
    UNION ALL SELECT source_pos, 'section_7', 1, section_7 FROM annual_filings
    UNION ALL SELECT source_pos, 'section_7A', 2, section_7A FROM annual_filings
    UNION ALL SELECT source_pos, 'section_8', 3, section_8 FROM annual_filings
),
cleaned AS (
    SELECT source_pos, section, section_pos,
           trim(regexp_replace(coalesce(raw, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS text
    FROM sec
),
kept AS (
    SELECT source_pos, section, section_pos, text, string_split(text, ' ') AS ws
    FROM cleaned WHERE length(text) >= 200
),
windows AS (
    SELECT source_pos, section, section_pos, text, ws, len(ws) AS n,
           unnest(range(0, CASE WHEN len(ws) <= 500 THEN 1 ELSE len(ws) END, 450)) AS st
    FROM kept
),
chunks AS (
    SELECT source_pos, section, section_pos,
           CAST(st // 450 AS INTEGER) AS chunk_idx,
           section || '_' || CAST(st // 450 AS VARCHAR) AS chunk_id,
           CASE WHEN n <= 500 THEN text ELSE array_to_string(ws[st + 1 : st + 500], ' ') END AS text,
           CAST(least(500, n - st) AS INTEGER) AS n_words
    FROM windows
)
,
pairs AS (
    SELECT c.source_pos, c.section, c.section_pos, c.chunk_idx, c.chunk_id, c.text, s.variable,
           CASE WHEN s.sections IS NOT NULL AND len(s.sections) > 0 AND list_contains(s.sections, c.section)
                THEN 1 ELSE 0 END AS in_s,
           CASE WHEN len(list_filter(coalesce(s.keywords, []::VARCHAR[]), lambda k: contains(lower(c.text), k))) > 0
                THEN 1 ELSE 0 END AS has_k
    FROM chunks c CROSS JOIN variable_specs s
),
flagged AS (
    SELECT *, max(in_s) OVER (PARTITION BY source_pos, variable) AS scoped FROM pairs
),
scope_pool AS (SELECT * FROM flagged WHERE in_s = scoped),
keyworded AS (
    SELECT *, max(has_k) OVER (PARTITION BY source_pos, variable) AS kmax FROM scope_pool
),
pool AS (
    SELECT source_pos, variable, chunk_id, section_pos, chunk_idx, text, scoped = 1 AS scoped,
           CAST(scoped * 2 + kmax AS INTEGER) AS tier
    FROM keyworded WHERE has_k = kmax
)
,
qwords AS (
    SELECT variable, unnest(string_split(lower(trim(regexp_replace(coalesce(query, ''), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')), ' ')) AS w
    FROM variable_specs
),
qvec AS (
    SELECT variable, CAST(('0x' || substr(md5(w), 1, 8)) AS UBIGINT) % 64 AS b, count(*) AS cnt
    FROM qwords WHERE w <> '' GROUP BY ALL
),
qnorm AS (SELECT variable, sum(cnt * cnt) AS n2 FROM qvec GROUP BY ALL),
pooled_chunks AS (SELECT DISTINCT source_pos, chunk_id, text FROM pool),
cwords AS (SELECT source_pos, chunk_id, unnest(string_split(lower(text), ' ')) AS w FROM pooled_chunks),
cvec AS (
    SELECT source_pos, chunk_id, CAST(('0x' || substr(md5(w), 1, 8)) AS UBIGINT) % 64 AS b, count(*) AS cnt
    FROM cwords WHERE w <> '' GROUP BY ALL
),
cnorm AS (SELECT source_pos, chunk_id, sum(cnt * cnt) AS n2 FROM cvec GROUP BY ALL),
dots AS (
    SELECT p.source_pos, p.variable, p.chunk_id, sum(c.cnt * q.cnt) AS dot
    FROM pool p JOIN cvec c ON c.source_pos = p.source_pos AND c.chunk_id = p.chunk_id
    JOIN qvec q ON q.variable = p.variable AND q.b = c.b
    GROUP BY ALL
),
scored AS (
    SELECT p.source_pos, p.variable, p.chunk_id, p.section_pos, p.chunk_idx, p.text, p.scoped, p.tier,
           CASE WHEN coalesce(qn.n2, 0) = 0 OR coalesce(cn.n2, 0) = 0 THEN 0.0
                ELSE coalesce(d.dot, 0) / (sqrt(qn.n2) * sqrt(cn.n2)) END AS score
    FROM pool p
    LEFT JOIN dots d ON d.source_pos = p.source_pos AND d.variable = p.variable AND d.chunk_id = p.chunk_id
    LEFT JOIN qnorm qn ON qn.variable = p.variable
    LEFT JOIN cnorm cn ON cn.source_pos = p.source_pos AND cn.chunk_id = p.chunk_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY source_pos, variable
                                      ORDER BY score DESC, section_pos DESC, chunk_idx DESC) AS INTEGER) AS rank
    FROM scored
)

SELECT source_pos, variable, string_agg(text, chr(10) || chr(10) || '---' || chr(10) || chr(10) ORDER BY rank) AS context,
       CAST(count(*) AS INTEGER) AS n_hits, CAST(sum(len(string_split(text, ' '))) AS BIGINT) AS n_words
FROM ranked WHERE rank <= 3 GROUP BY ALL
