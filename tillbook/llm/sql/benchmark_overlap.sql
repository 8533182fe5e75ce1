-- Every document position is compared with every benchmark window of every length.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), numbered AS MATERIALIZED (
    FROM texts
), windows AS (
    SELECT id::VARCHAR AS item, width, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM (
        SELECT *, least(len(words), 13) AS width, unnest(range(1, len(words) - width + 2)) AS start
        FROM numbered WHERE is_item AND len(words) > 0
    )
), places AS (
    SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM numbered JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS hit_words, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT row_no, item, unnest(range(start, start + width)) AS word_no
        FROM places JOIN windows USING (width, passage)
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM numbered LEFT JOIN hits USING (row_no)
WHERE NOT is_item
