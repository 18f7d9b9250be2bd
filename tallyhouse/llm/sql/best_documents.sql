WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), occurrences AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM occurrences WHERE side = 'document' GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) AS terms FROM postings GROUP BY ALL
), corpus AS (
    SELECT count(*) AS documents, sum(terms) AS all_terms FROM lengths
), dampings AS (
    SELECT doc_id, 10 + (90 * terms * documents) // all_terms AS m FROM lengths, corpus
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, documents
), scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM occurrences WHERE side = 'item')
    JOIN weights USING (term) JOIN postings USING (term) JOIN dampings USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 10
