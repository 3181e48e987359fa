WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT l.location_id, l.name, CAST(COUNT(*) AS BIGINT) AS tickets,
       CAST(COUNT(*) FILTER (WHERE t.customer_id IS NULL) AS BIGINT) AS guest_tickets,
       CAST(COUNT(*) FILTER (WHERE t.customer_id IS NULL) AS DOUBLE) / COUNT(*) AS guest_share
FROM t JOIN locations l ON t.purchase_location_id = l.location_id
GROUP BY 1, 2
