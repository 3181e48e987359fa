WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT tr.trip_id, b.capacity, CAST(COUNT(*) AS BIGINT) AS quantity
FROM t JOIN trips tr ON t.trip_id = tr.trip_id JOIN buses b ON tr.bus_id = b.bus_id
WHERE year(tr.date) IN (2016, 2017)
GROUP BY tr.trip_id, b.capacity
HAVING COUNT(*) >= b.capacity * 0.25 AND COUNT(*) <= b.capacity * 0.75
ORDER BY quantity DESC, tr.trip_id
