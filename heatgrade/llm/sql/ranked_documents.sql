WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT false, item_id, text FROM benchmark
), occurrences AS (
    SELECT is_document, id, text_no,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT *, row_number() OVER () AS text_no FROM texts)
), counted AS MATERIALIZED (
    SELECT is_document, id, text_no, term, count(*) AS tf FROM occurrences GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, text_no, term, tf,
           sum(tf) OVER (PARTITION BY text_no)::BIGINT AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM counted WHERE is_document
), corpus AS (
    SELECT count(DISTINCT text_no) AS all_documents, sum(tf)::BIGINT AS all_terms FROM postings
), scores AS (
    SELECT q.id AS item_id, q.text_no AS item_no, p.doc_id,
           sum(q.tf * floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * p.tf)
                  // (1000 * p.tf + 8 * (25 + (75 * n * all_documents) // all_terms))))::BIGINT AS score
    FROM counted q JOIN postings p USING (term), corpus
    WHERE NOT q.is_document
    GROUP BY q.id, q.text_no, p.doc_id, p.text_no
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id NULLS FIRST)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
