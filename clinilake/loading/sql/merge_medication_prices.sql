WITH notice AS (
    SELECT row_key AS medication_id, fields
    FROM parsed_message
    WHERE target_table = 'medication' AND change_kind IN ('insert', 'update')
      AND row_key IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY row_key ORDER BY changed_at DESC NULLS LAST, message_id DESC)
), listed AS (
    SELECT medication_id, if(fields IS NULL, m.medication_name, fields[2]) AS medication_name,
           if(fields IS NULL, m.current_price, fields[3]::INT) AS current_price,
           m.current_price AS old_price
    FROM medication m FULL JOIN notice USING (medication_id)
)
SELECT listed.*, count(item_id) AS items,
       items * (current_price::BIGINT - old_price) AS value_change
FROM listed LEFT JOIN prescription_item USING (medication_id)
GROUP BY 1, 2, 3, 4
