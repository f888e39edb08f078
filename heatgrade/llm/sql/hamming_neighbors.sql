WITH codes AS (
    SELECT vec_id,
           array_to_string([if(x > 0 AND NOT isnan(x), 1, 0) FOR x IN embedding], '')::BIT AS code
    FROM embeddings WHERE embedding IS NOT NULL
), distances AS (
    SELECT q.vec_id AS query_id, item.vec_id AS neighbor_id,
           bit_count(xor(q.code, item.code))::INT AS distance
    FROM codes q, codes item WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS rank,
       neighbor_id, distance
FROM distances
QUALIFY rank <= 10
