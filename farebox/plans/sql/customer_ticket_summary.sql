WITH t AS (SELECT DISTINCT * FROM tickets),
n AS (SELECT customer_id, COUNT(*) AS n FROM t WHERE customer_id IS NOT NULL GROUP BY 1),
md AS (SELECT c.*, CASE WHEN strftime(c.birth_date, '%m-%d') = '02-29' THEN '02-28'
                        ELSE strftime(c.birth_date, '%m-%d') END AS bday
       FROM customers c)
SELECT c.customer_id, c.first_name, c.last_name, c.birth_date,
       CAST(2018 - year(c.birth_date) - CASE WHEN '01-01' < c.bday THEN 1 ELSE 0 END AS INTEGER) AS age,
       CAST(COALESCE(n.n, 0) AS BIGINT) AS tickets_bought
FROM md c LEFT JOIN n ON c.customer_id = n.customer_id
ORDER BY tickets_bought DESC, c.customer_id
LIMIT 50
