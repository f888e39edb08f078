WITH RECURSIVE points AS (
    SELECT row_number() OVER () AS point_no, vec_id,
           [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids AS (
    (SELECT 0 AS round_no,
            (row_number() OVER (ORDER BY sha256('3:' || vec_id), vector) - 1)::INT AS cluster,
            vector AS centroid
     FROM points QUALIFY cluster < 8)
    UNION ALL
    (WITH nearest AS (
        SELECT vector, cluster FROM points, centroids
        QUALIFY row_number() OVER (
            PARTITION BY point_no
            ORDER BY list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i])
                               FOR i IN range(1, 65)]), cluster) = 1
     ), means AS (
        SELECT cluster, i, floor(sum(vector[i]) / count(*))::BIGINT AS mean
        FROM nearest, range(1, 65) AS dimensions(i) GROUP BY ALL
     ), moved AS (
        SELECT cluster, list(mean ORDER BY i) AS mean FROM means GROUP BY ALL
     )
     SELECT round_no + 1, cluster, coalesce(mean, centroid)
     FROM centroids LEFT JOIN moved USING (cluster) WHERE round_no < 10)
), members AS (
    SELECT vec_id, cluster, centroid,
           list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i])
                     FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids WHERE round_no = 10
    QUALIFY row_number() OVER (PARTITION BY point_no ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members
