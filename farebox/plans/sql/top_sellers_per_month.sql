WITH t AS (SELECT DISTINCT * FROM tickets),
m AS (SELECT CAST(date_trunc('month', t.purchase_date) AS DATE) AS month, e.employee_id, e.first_name, e.last_name,
             COUNT(*) AS tickets, SUM(t.final_price) AS revenue
      FROM t JOIN employees e ON t.employee_id = e.employee_id GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, employee_id) AS rank FROM m)
SELECT month, CAST(rank AS INTEGER) AS rank, employee_id, first_name, last_name, CAST(tickets AS BIGINT) AS tickets,
       CAST(revenue AS DECIMAL(20,2)) AS revenue
FROM r WHERE rank <= 3
