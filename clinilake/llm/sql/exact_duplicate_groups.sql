SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       row_number() OVER (PARTITION BY folded ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(folded) AS text_sha256
FROM folded_documents
WINDOW equal_texts AS (PARTITION BY folded)
