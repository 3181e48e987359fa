WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT e.employee_id, e.first_name, e.last_name, CAST(COUNT(*) AS BIGINT) AS TicketsSold
FROM t JOIN employees e ON t.employee_id = e.employee_id
WHERE t.discount_id IS NULL AND t.purchase_date BETWEEN DATE '2017-10-01' AND DATE '2017-12-31'
GROUP BY 1, 2, 3
ORDER BY TicketsSold DESC, e.employee_id
LIMIT 5
