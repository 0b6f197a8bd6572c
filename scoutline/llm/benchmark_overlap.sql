-- The words of each document that lie in a ten-word window of a benchmark item.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), hits AS (
    SELECT d.id AS doc_id, i.id AS item_id, unnest(range(d.place, d.place + len(i.run))) AS place
    FROM (FROM ahead WHERE NOT is_item) d
    JOIN (FROM ahead WHERE is_item AND len(run) = least(n_words, 10)) i ON d.word = i.word AND d.run[1:len(i.run)] = i.run
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found ON doc_id = id
WHERE NOT is_item
