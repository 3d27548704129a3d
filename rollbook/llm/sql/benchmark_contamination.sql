WITH split AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), items AS (
    SELECT id, words, least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), stretches AS MATERIALIZED (
    SELECT is_item, id, width, unnest(places) AS place,
        unnest([array_to_string(words[place:place + width - 1], ' ') FOR place IN places]) AS passage
    FROM (
        SELECT *, generate_series(1, len(words) - width + 1) AS places
        FROM (
            SELECT true AS is_item, * FROM items
            UNION ALL
            SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) FROM split WHERE NOT is_item
        )
    )
), hit_words AS (
    SELECT document.id AS doc_id, item.id AS item_id, unnest(range(document.place, document.place + item.width)) AS word
    FROM stretches document JOIN stretches item USING (passage)
    WHERE item.is_item AND NOT document.is_item
), hits AS (
    SELECT doc_id AS id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hit_words
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
