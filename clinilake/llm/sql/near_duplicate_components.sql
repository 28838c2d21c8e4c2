WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, words FROM folded_documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT row_no, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM texts)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle)
          GROUP BY ALL)
    JOIN sizes a ON a.row_no = one
    JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reachable AS (
    SELECT row_no, row_no AS reached FROM texts
    UNION
    SELECT row_no, other FROM reachable JOIN links ON reached = one
)
SELECT own.doc_id,
       coalesce(any_value(size), 0) AS n_shingles,
       min(found.doc_id) AS component_id,
       own.doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts own
JOIN reachable ON reachable.row_no = own.row_no
JOIN texts found ON found.row_no = reached
LEFT JOIN sizes ON sizes.row_no = own.row_no
GROUP BY own.row_no, own.doc_id
