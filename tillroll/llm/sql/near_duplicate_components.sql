WITH RECURSIVE shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(lowered[i:i + 4], ' ') FOR i IN range(1, greatest(len(lowered) - 3, 2))]) AS shingle
    FROM document_words
    WHERE len(lowered) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY source, target, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = reached
)
SELECT
    doc_id, n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE source = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
