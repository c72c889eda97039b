WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
), counts AS MATERIALIZED (
    SELECT is_document, id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
           count(*) AS tf
    FROM (SELECT *, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM texts)
    GROUP BY ALL
), lengths AS (
    SELECT id, CAST(sum(tf) AS BIGINT) AS length FROM counts WHERE is_document GROUP BY id
), relative_lengths AS (
    SELECT id, 50 + 50 * length * count(*) OVER () // CAST(sum(length) OVER () AS BIGINT) AS percent FROM lengths
), weights AS (
    SELECT term,
           CAST(floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight
    FROM counts WHERE is_document GROUP BY term
), scores AS (
    SELECT item.id AS item_id, held.id AS doc_id,
           CAST(sum(weight * (1000000000 * held.tf // (1000 * held.tf + 20 * percent))) AS BIGINT) AS score
    FROM counts item
    JOIN counts held ON held.term = item.term AND held.is_document AND NOT item.is_document
    JOIN weights ON weights.term = item.term
    JOIN relative_lengths ON relative_lengths.id = held.id
    GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
