WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS tokens
    FROM documents
),
judged AS (
    SELECT part,
           concat(
               if(len(tokens) < 200, 'A', ''),
               if(100 * len(list_distinct(tokens)) < 50 * len(tokens), 'B', ''),
               if(100 * length(regexp_replace(body, '[^A-Z]+', '', 'g')) > 3 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
           ) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order,
           step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
fates AS (
    -- The step that removes a document is that of the first filter it fails, or 6 if it stays.
    SELECT *, filter_order[step] AS letter,
           1 + length(regexp_extract(filter_order, '^[^_' || failed || ']*')) AS removed_at
    FROM judged, steps
),
counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (removed_at = step AND good) AS good_lost,
           count(*) FILTER (removed_at = step AND toxic) AS toxic_lost,
           letter
    FROM fates
    GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter),
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM counted
