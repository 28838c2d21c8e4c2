SELECT report_name, n AS row_count, (n * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM (
    SELECT 'no_shows_by_specialty', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM no_shows_by_specialty)
    UNION ALL
    SELECT 'monthly_demand', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM monthly_demand)
    UNION ALL
    SELECT 'covered_appointments', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM covered_appointments)
    UNION ALL
    SELECT 'attendance_by_wait', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM attendance_by_wait)
    UNION ALL
    SELECT 'specialty_workload', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM specialty_workload)
    UNION ALL
    SELECT 'covered_patient_spend', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM covered_patient_spend)
    UNION ALL
    SELECT 'prescribing_by_specialty', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM prescribing_by_specialty)
    UNION ALL
    SELECT 'reimbursement_delay', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM reimbursement_delay)
    UNION ALL
    SELECT 'monthly_cost_recovery', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM monthly_cost_recovery)
    UNION ALL
    SELECT 'specialty_spend_ytd', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM specialty_spend_ytd)
    UNION ALL
    SELECT 'cancellations_by_reason', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM cancellations_by_reason)
    UNION ALL
    SELECT 'cancellations_by_month', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM cancellations_by_month)
    UNION ALL
    SELECT 'attendance_by_facility', n, [*COLUMNS (* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS (*)) FROM attendance_by_facility)
) AS counted (report_name, n, filled)
