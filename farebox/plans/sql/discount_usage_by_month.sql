WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT d.discount_id, CAST(date_trunc('month', t.purchase_date) AS DATE) AS month, d.name AS discount_name,
       CAST(COUNT(*) AS BIGINT) AS tickets,
       CAST(SUM(t.final_price * d.percentage) * 0.01 AS DECIMAL(38,6)) AS total_discount
FROM t JOIN discounts d ON t.discount_id = d.discount_id
GROUP BY 1, 2, 3
