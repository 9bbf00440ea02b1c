WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
           CAST(unnest(embedding) AS DOUBLE) AS x
    FROM embeddings
), quantized AS (
    SELECT vec_id, dimension, TRY_CAST(floor(64 * x) AS BIGINT) AS value
    FROM components
    WHERE vec_id NOT IN (SELECT vec_id FROM components WHERE x IS NULL OR NOT isfinite(x))
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(sum(q.value * c.value) AS BIGINT) AS score
    FROM quantized AS q JOIN quantized AS c USING (dimension)
    WHERE q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
    GROUP BY ALL
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
