WITH named AS (
    SELECT ticket_id FROM payments UNION ALL SELECT ticket_id FROM refunds
    UNION ALL SELECT ticket_id FROM cancellations
)
SELECT t.ticket_id, count(n.ticket_id) AS naming_rows, count(n.ticket_id) > 0 AS refused
FROM (SELECT DISTINCT ticket_id FROM tickets) t LEFT JOIN named n ON n.ticket_id = t.ticket_id
GROUP BY t.ticket_id
