WITH totals AS (
    SELECT c.customer_id, CAST(coalesce(sum(t.final_price), 0) AS DECIMAL(20, 2)) AS total_spent
    FROM customers c
    LEFT JOIN (SELECT DISTINCT ticket_id, customer_id, final_price FROM tickets) t USING (customer_id)
    GROUP BY c.customer_id
)
SELECT customer_id, total_spent, percent_rank() OVER (ORDER BY total_spent) AS spend_percent_rank
FROM totals
