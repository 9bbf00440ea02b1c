WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT is_item, id, n,
           unnest(generate_series(1, len(words) - n + 1)) AS start,
           unnest(list_transform(generate_series(1, len(words) - n + 1),
                                 lambda i: array_to_string(words[i:i + n - 1], ' '))) AS passage
    FROM texts JOIN lengths ON NOT is_item OR n = least(len(words), 13)
), hit_words AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.start, doc.start + doc.n)) AS place
    FROM passages AS doc JOIN passages AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           array_to_string(list_sort(list(DISTINCT CAST(item_id AS VARCHAR))), ',') AS listed
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
