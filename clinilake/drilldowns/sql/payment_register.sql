SELECT payment_id, prescription_id, amount AS reimbursed, amount < 0 AS is_reversal FROM payment
