-- Compares all documents that share a word pair, so this suits small tables only.
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered
),
shingles AS (
    SELECT doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle FROM split WHERE len(words) > 1
    UNION
    SELECT doc_id, words[1] FROM split WHERE len(words) = 1
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
sized AS (
    FROM shingles JOIN sizes USING (doc_id)
),
links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized AS one
    JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS source FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, n_shingles, min(source) AS component_id, doc_id = min(source) AS kept
FROM reached
JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
