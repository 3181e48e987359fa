WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT e.employee_id, CAST(year(t.purchase_date) AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS tickets_sold,
       CAST(SUM(t.final_price) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(t.discount_id) AS BIGINT) AS discounted_tickets,
       CAST(COUNT(*) FILTER (WHERE t.customer_id IS NULL) AS BIGINT) AS guest_tickets
FROM t JOIN employees e ON t.employee_id = e.employee_id
GROUP BY 1, 2
