WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM stretches JOIN windows USING (size, passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
