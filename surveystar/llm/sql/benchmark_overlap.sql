WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
),
sized_items AS (
    SELECT item_id, words, least(len(words), 13) AS size FROM item_words WHERE len(words) > 0
),
item_windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)]) AS passage
    FROM sized_items
),
document_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)]) AS passage
    FROM document_words JOIN (SELECT DISTINCT size FROM sized_items) ON size <= len(words)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM document_windows JOIN item_windows USING (size, passage)
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit_words, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(hit_words, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hit_words >= len(words), false) AS contaminated
FROM document_words LEFT JOIN totals USING (doc_id)
