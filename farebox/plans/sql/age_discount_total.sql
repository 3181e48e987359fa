WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT CAST(SUM(t.final_price * d.percentage) * 0.01 AS DECIMAL(38,6)) AS total_discounted_amount,
       CAST(COUNT(*) AS BIGINT) AS tickets_with_discount
FROM t JOIN customers c ON t.customer_id = c.customer_id
       JOIN discounts d ON t.discount_id = d.discount_id
WHERE year(t.purchase_date) = 2017
  AND (year(t.purchase_date) - year(c.birth_date) < 23 OR year(t.purchase_date) - year(c.birth_date) > 65)
