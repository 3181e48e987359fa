WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT l.location_type_id, CAST(COUNT(*) AS BIGINT) AS tickets_sold
FROM t JOIN locations l ON t.purchase_location_id = l.location_id
WHERE t.customer_id IN (SELECT customer_id FROM customers)
  AND year(t.purchase_date) IN (2016, 2017) AND month(t.purchase_date) IN (1, 2)
GROUP BY 1
ORDER BY tickets_sold DESC, location_type_id
LIMIT 3
