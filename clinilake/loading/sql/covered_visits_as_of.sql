WITH notice AS (
    SELECT row_key, changed_at::DATE AS day,
           last(try_cast(fields[6] AS BOOLEAN) IS TRUE ORDER BY changed_at, message_id) AS says
    FROM parsed_message
    WHERE target_table = 'patient' AND change_kind IN ('insert', 'update')
      AND changed_at IS NOT NULL AND row_key IS NOT NULL
    GROUP BY ALL
), visit AS (
    SELECT scheduled_on, has_coverage IS TRUE AS on_file, coalesce(says, on_file) AS held
    FROM booking ASOF LEFT JOIN notice ON row_key = patient_id AND scheduled_on >= day
    WHERE came AND has_patient AND scheduled_on IS NOT NULL
)
SELECT year(scheduled_on)::INT AS year, month(scheduled_on)::INT AS month, count(*) AS visits,
       count(*) FILTER (held) AS covered, count(*) FILTER (held AND NOT on_file) AS gained,
       count(*) FILTER (on_file AND NOT held) AS lost
FROM visit
GROUP BY ALL
