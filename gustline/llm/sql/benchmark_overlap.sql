-- needs: folded_texts
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM folded_texts
), items AS (
    SELECT
        item_id::VARCHAR AS item,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words,
        least(len(words), 13) AS width
    FROM benchmark
    WHERE len(words) > 0
), item_windows AS (
    SELECT
        item,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)])
            AS passage
    FROM items
), document_windows AS (
    SELECT
        doc_id,
        width,
        unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)])
            AS passage
    FROM worded, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place
    FROM document_windows JOIN item_windows USING (passage)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
