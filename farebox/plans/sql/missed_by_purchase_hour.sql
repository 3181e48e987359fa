WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT CAST(purchase_time // 3600 AS INTEGER) AS purchase_hour, CAST(COUNT(*) AS BIGINT) AS missed_tickets_count
FROM t
WHERE customer_id IS NULL AND (boarding_date IS NULL OR boarding_time IS NULL)
GROUP BY 1
ORDER BY missed_tickets_count DESC, purchase_hour
