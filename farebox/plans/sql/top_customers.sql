WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT c.customer_id, c.first_name, c.last_name, CAST(COUNT(*) AS BIGINT) AS tickets_bought,
       CAST(SUM(t.final_price) AS DECIMAL(20,2)) AS total_revenue
FROM t JOIN customers c ON t.customer_id = c.customer_id JOIN trips tr ON t.trip_id = tr.trip_id
WHERE t.boarding_date >= DATE '2016-01-01' AND t.boarding_date < DATE '2016-05-01'
  AND tr.start_time_actual > 39600
GROUP BY 1, 2, 3
ORDER BY tickets_bought DESC, c.customer_id
LIMIT 3
