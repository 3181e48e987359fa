WITH i AS (SELECT DISTINCT change_id, changed_at FROM ticket_changes WHERE op = 'I')
SELECT change_id,
       CAST((SELECT max(ticket_id) FROM tickets) + row_number() OVER (ORDER BY changed_at, change_id) AS BIGINT) AS new_ticket_id
FROM i
