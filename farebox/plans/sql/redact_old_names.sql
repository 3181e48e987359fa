SELECT table_name, CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(DISTINCT id) AS names_cleared
FROM (
    SELECT 'tickets' AS table_name, ticket_id AS id, purchase_date, customer_name FROM tickets
    UNION ALL SELECT 'ticket_changes', change_id, purchase_date, customer_name FROM ticket_changes
)
WHERE purchase_date < DATE '2017-01-01' AND customer_name IS NOT NULL
GROUP BY ALL
