WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT tr.route_id, CAST(date_trunc('month', tr.date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS tickets,
       CAST(SUM(t.final_price) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) FILTER (WHERE t.customer_id IS NULL) AS BIGINT) AS guest_tickets,
       CAST(COUNT(t.discount_id) AS BIGINT) AS discounted_tickets
FROM t JOIN trips tr ON t.trip_id = tr.trip_id
WHERE tr.route_id IS NOT NULL
GROUP BY 1, 2
