WITH t AS (SELECT DISTINCT ticket_id, customer_id FROM tickets),
gone AS (SELECT customer_id FROM customers WHERE registration_date < DATE '2010-07-01'),
c AS (SELECT CAST(COUNT(*) AS BIGINT) AS b, CAST((SELECT COUNT(*) FROM gone) AS BIGINT) AS d FROM customers),
k AS (SELECT CAST(COUNT(DISTINCT ticket_id) AS BIGINT) AS b,
             CAST(COUNT(DISTINCT ticket_id) FILTER (WHERE customer_id IN (SELECT customer_id FROM gone)) AS BIGINT) AS d
      FROM t)
SELECT 'customers' AS table_name, b AS rows_before, d AS rows_deleted, b - d AS rows_after FROM c
UNION ALL
SELECT 'tickets', b, d, b - d FROM k
