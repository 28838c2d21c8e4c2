SELECT status, count(*) AS appointments FROM appointment GROUP BY status
