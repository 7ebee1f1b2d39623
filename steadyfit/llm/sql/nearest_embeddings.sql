WITH usable AS MATERIALIZED (
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM usable
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, coalesce(list_sum(list_transform(
        list_zip(query.vector, other.vector), lambda pair: pair[1] * pair[2]
    )), 0)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM quantised WHERE vec_id % 100 = 0) AS query
    JOIN quantised AS other ON other.vec_id <> query.vec_id
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
