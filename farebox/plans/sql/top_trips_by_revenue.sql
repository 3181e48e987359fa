WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT CAST(SUM(t.final_price) AS DECIMAL(20,2)) AS max_revenue, tr.trip_id
FROM t JOIN trips tr ON t.trip_id = tr.trip_id
WHERE year(tr.date) = 2016 AND month(tr.date) IN (1, 2, 3) AND isodow(tr.date) BETWEEN 1 AND 5
GROUP BY tr.trip_id
ORDER BY max_revenue DESC NULLS LAST, tr.trip_id
LIMIT 10
