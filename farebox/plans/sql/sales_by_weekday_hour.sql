WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT CAST(isodow(purchase_date) AS INTEGER) AS weekday, CAST(purchase_time // 3600 AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS tickets, CAST(SUM(final_price) AS DECIMAL(20,2)) AS revenue
FROM t GROUP BY 1, 2
