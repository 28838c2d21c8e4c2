SELECT medication_id, spend::BIGINT AS spend, reached / nullif(total, 0) AS cumulative_share,
       CASE WHEN spend = 0 THEN 'C'
            WHEN 100 * (reached - spend) < 80 * total THEN 'A'
            WHEN 100 * (reached - spend) < 95 * total THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (
    SELECT medication_id, coalesce(sum(price) FILTER (price > 0), 0) AS spend,
           sum(spend) OVER (ORDER BY spend DESC, medication_id) AS reached,
           sum(spend) OVER () AS total
    FROM medication LEFT JOIN prescription_item USING (medication_id)
    GROUP BY medication_id
)
