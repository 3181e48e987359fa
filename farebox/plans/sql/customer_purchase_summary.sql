WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT c.customer_id, CAST(COUNT(t.ticket_id) AS BIGINT) AS tickets_bought,
       CAST(SUM(t.final_price) AS DECIMAL(20,2)) AS total_spent,
       MIN(t.purchase_date) AS first_purchase_date, MAX(t.purchase_date) AS last_purchase_date,
       CAST(COUNT(t.ticket_id) FILTER (WHERE t.boarding_date IS NULL OR t.boarding_time IS NULL) AS BIGINT) AS missed_tickets
FROM customers c LEFT JOIN t ON t.customer_id = c.customer_id
GROUP BY c.customer_id
