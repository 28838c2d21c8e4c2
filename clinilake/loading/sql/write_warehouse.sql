SELECT table_name, n AS row_count, min(row_key) AS min_key, max(row_key) AS max_key,
       (n * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM (
    SELECT 'calendar', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM calendar)
    UNION ALL
    SELECT 'specialty', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM specialty)
    UNION ALL
    SELECT 'cancellation_reason', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM cancellation_reason)
    UNION ALL
    SELECT 'medication', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM medication)
    UNION ALL
    SELECT 'facility', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM facility)
    UNION ALL
    SELECT 'doctor_specialty', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM doctor_specialty)
    UNION ALL
    SELECT 'patient', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM patient)
    UNION ALL
    SELECT 'prescription', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM prescription)
    UNION ALL
    SELECT 'prescription_item', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM prescription_item)
    UNION ALL
    SELECT 'payment', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM payment)
    UNION ALL
    SELECT 'appointment', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM appointment)
) AS counted (table_name, n, filled)
LEFT JOIN stored_key USING (table_name)
GROUP BY table_name, n, filled
