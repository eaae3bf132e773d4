-- Compares all texts that share any four-word shingle.
-- Uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT
        doc_id,
        translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, unnest(list_transform(
            generate_series(1, greatest(len(words) - 3, 1)),
            lambda first: array_to_string(words[first:first + 3], ' ')
        )) AS shingle
        FROM document_words
        WHERE len(words) > 0
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT ours.doc_id, theirs.doc_id AS other_id
    FROM sized AS ours
    JOIN sized AS theirs USING (shingle)
    GROUP BY ours.doc_id, theirs.doc_id, ours.size, theirs.size
    HAVING 100 * count(*) >= 80 * (ours.size + theirs.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable
    JOIN links ON links.doc_id = reachable.other_id
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(other_id) AS component_id,
    doc_id = min(other_id) AS kept
FROM reachable
GROUP BY doc_id
