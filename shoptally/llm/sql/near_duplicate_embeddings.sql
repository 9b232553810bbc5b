-- Compares all vectors of a label, so this suits small tables only.
WITH RECURSIVE coordinates AS (
    SELECT vec_id, label, len(embedding) AS width, generate_subscripts(embedding, 1) AS axis,
        unnest(embedding)::DOUBLE AS x
    FROM embeddings
    WHERE len([item FOR item IN embedding IF isfinite(item)]) = len(embedding)
),
links AS MATERIALIZED (
    SELECT one.vec_id AS source, other.vec_id AS target
    FROM coordinates AS one
    JOIN coordinates AS other USING (label, width, axis)
    WHERE one.vec_id <> other.vec_id
    GROUP BY one.vec_id, other.vec_id
    HAVING sum(one.x * other.x) / nullif(sqrt(sum(one.x * one.x)) * sqrt(sum(other.x * other.x)), 0) >= 0.98
),
degrees AS (
    SELECT vec_id, count(target) AS n_links FROM embeddings LEFT JOIN links ON source = vec_id GROUP BY ALL
),
reached AS (
    SELECT vec_id, vec_id AS source FROM embeddings
    UNION
    SELECT vec_id, target FROM reached JOIN links USING (source)
)
SELECT vec_id, n_links, min(source) AS component_id, vec_id = min(source) AS kept
FROM reached
JOIN degrees USING (vec_id)
GROUP BY vec_id, n_links
