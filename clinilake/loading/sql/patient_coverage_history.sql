WITH version AS (
    SELECT patient_id, has_coverage, NULL::TIMESTAMP AS valid_from FROM patient
    UNION ALL
    SELECT row_key, try_cast(fields[6] AS BOOLEAN), changed_at
    FROM parsed_message
    WHERE target_table = 'patient' AND change_kind IN ('insert', 'update')
      AND changed_at IS NOT NULL AND row_key IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY row_key, changed_at)
), opening AS (
    SELECT * FROM version
    WINDOW by_time AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER by_time = 1
         OR has_coverage IS DISTINCT FROM lag(has_coverage) OVER by_time
)
SELECT patient_id, (row_number() OVER by_time)::INT AS period_no, has_coverage, valid_from,
       lead(valid_from) OVER by_time AS valid_to
FROM opening
WINDOW by_time AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
