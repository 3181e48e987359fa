WITH b AS (SELECT DISTINCT ticket_id, final_price FROM tickets),
c AS (SELECT DISTINCT change_id, op, ticket_id, final_price FROM ticket_changes),
a AS (SELECT c.change_id, c.ticket_id, b.final_price AS old_price, c.final_price AS attempted_price
      FROM c JOIN b ON c.ticket_id = b.ticket_id
      WHERE c.op IN ('U', 'I') AND c.final_price IS DISTINCT FROM b.final_price)
SELECT *, CAST((SELECT COUNT(*) FROM a) AS BIGINT) AS attempt_count FROM a
