WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
n AS (SELECT vec_id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS nrm FROM e),
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id,
           CASE WHEN coalesce(a.nrm, 0) = 0 OR coalesce(b.nrm, 0) = 0 THEN 0.0 ELSE list_dot_product(a.v, b.v) / (a.nrm * b.nrm) END AS score
    FROM n a JOIN n b ON a.vec_id <> b.vec_id
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbor_id DESC) AS INTEGER) AS rank FROM pairs)
SELECT vec_id, rank, neighbor_id, score FROM r WHERE rank <= 5
