SELECT prescription_id, coalesce(i.n, 0) AS items, coalesce(p.n, 0) AS payments,
       coalesce(prices, 0)::BIGINT AS cost, coalesce(amounts, 0)::BIGINT AS paid,
       cost - paid AS balance,
       CASE sign(balance) WHEN 1 THEN 'open' WHEN -1 THEN 'overpaid' ELSE 'settled' END AS standing
FROM (
    SELECT prescription_id, count(*) AS n, sum(price) AS prices FROM prescription_item GROUP BY ALL
) i
FULL JOIN (
    SELECT prescription_id, count(*) AS n, sum(amount) AS amounts FROM payment GROUP BY ALL
) p USING (prescription_id)
WHERE prescription_id IS NOT NULL
