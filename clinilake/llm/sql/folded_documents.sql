-- Each text with A-Z lower-cased and null read as empty, and its words between ASCII white space.
SELECT doc_id, folded, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words
FROM (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded
    FROM documents
)
