WITH item AS (
    SELECT coalesce(price, 0) AS price, r.prescription_id IS NOT NULL AS is_stored,
           coalesce(r.date_id IN (SELECT date_id FROM calendar), false) AS is_dated,
           coalesce(medication_id IN (SELECT medication_id FROM medication), false) AS is_known,
           coalesce(covered, 0) AS covered, coalesce(in_specialty, 0) AS in_specialty,
           coalesce(payments, 1) AS payments
    FROM prescription_item
    LEFT JOIN prescription r USING (prescription_id)
    LEFT JOIN (
        SELECT prescription_id, count(*) FILTER (has_coverage) AS covered,
               count(*) FILTER (has_specialty) AS in_specialty
        FROM booking GROUP BY ALL
    ) USING (prescription_id)
    LEFT JOIN (SELECT prescription_id, count(*) AS payments FROM payment GROUP BY ALL)
        USING (prescription_id)
    -- One free line, so that an empty table still gives five rows.
    UNION ALL SELECT 0, false, false, false, 0, 0, 0
), counted AS (
    UNPIVOT (
        SELECT price,
               if(is_dated, covered, 0) AS covered_patient_spend,
               in_specialty AS prescribing_by_specialty,
               if(is_dated, in_specialty, 0) AS specialty_spend_ytd,
               if(is_dated, payments, 0) AS reimbursement_delay,
               if(is_stored AND is_known, payments, 0) AS monthly_cost_recovery
        FROM item
    ) ON COLUMNS (* EXCLUDE (price)) INTO NAME report_name VALUE n
)
SELECT report_name, sum(price)::BIGINT AS item_total, sum(if(n = 0, price, 0))::BIGINT AS omitted,
       sum(if(n > 1, price * (n - 1), 0))::BIGINT AS counted_again,
       sum(price * n)::BIGINT AS reported_total
FROM counted
GROUP BY report_name
