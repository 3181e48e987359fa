WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT ct.name AS cabin_type, CAST(COUNT(*) AS BIGINT) AS tickets_sold
FROM t JOIN cabin_types ct ON t.cabin_type_id = ct.cabin_type_id
WHERE t.customer_id IS NOT NULL AND t.discount_id IS NULL
  AND t.purchase_date >= DATE '2017-01-01' AND t.purchase_date < DATE '2017-04-01'
GROUP BY ct.name
ORDER BY tickets_sold DESC, cabin_type
LIMIT 1
