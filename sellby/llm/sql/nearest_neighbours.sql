WITH vectors AS MATERIALIZED (
    SELECT vec_id, row_number() OVER () AS row_no, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM (SELECT q.row_no, q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
      FROM vectors q
      JOIN vectors c ON c.row_no <> q.row_no
      WHERE q.vec_id % 50 = 0)
QUALIFY rank <= 5
