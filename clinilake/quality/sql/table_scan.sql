SELECT table_name, column_name, if(kind = 'time', 'string', kind) AS data_type,
       counts[position][1] AS row_count, row_count - counts[position][2] AS null_count,
       counts[position][3] AS distinct_count
FROM (
    SELECT 'calendar', [*COLUMNS (*)]
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM calendar)
    UNION ALL
    SELECT 'specialty', [*COLUMNS (*)]
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM specialty)
    UNION ALL
    SELECT 'cancellation_reason', [*COLUMNS (*)]
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM cancellation_reason)
    UNION ALL
    SELECT 'medication', [*COLUMNS (*)]
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM medication)
    UNION ALL
    SELECT 'facility', [*COLUMNS (*)]
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM facility)
    UNION ALL
    SELECT 'doctor_specialty', [*COLUMNS (*)]
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM doctor_specialty)
    UNION ALL
    SELECT 'patient', [*COLUMNS (*)]
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM patient)
    UNION ALL
    SELECT 'prescription', [*COLUMNS (*)]
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM prescription)
    UNION ALL
    SELECT 'prescription_item', [*COLUMNS (*)]
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM prescription_item)
    UNION ALL
    SELECT 'payment', [*COLUMNS (*)]
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM payment)
    UNION ALL
    SELECT 'appointment', [*COLUMNS (*)]
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM appointment)
) AS counted (table_name, counts)
JOIN declared_column USING (table_name)
