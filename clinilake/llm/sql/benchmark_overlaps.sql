WITH both_tables AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), phrases AS MATERIALIZED (
    SELECT row_no, is_item, id, place, n_words, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM (SELECT row_no, is_item, id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM both_tables)
), hits AS (
    SELECT doc.row_no, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + len(item.phrase))) AS hit
    FROM (SELECT * FROM phrases WHERE NOT is_item) doc
    JOIN (SELECT * FROM phrases WHERE is_item AND len(phrase) = least(n_words, 13)) item
        ON doc.phrase[1] = item.phrase[1] AND doc.phrase[:len(item.phrase)] = item.phrase
), per_document AS (
    SELECT row_no, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY row_no
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(hit_words, 0) AS n_hit,
       coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM both_tables LEFT JOIN per_document USING (row_no)
WHERE NOT is_item
