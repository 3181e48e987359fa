WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT ro.route_id, CAST(COUNT(*) AS BIGINT) AS missed_trips
FROM t JOIN trips tr ON t.trip_id = tr.trip_id JOIN routes ro ON tr.route_id = ro.route_id
WHERE t.customer_id IS NOT NULL AND (t.boarding_date IS NULL OR t.boarding_time IS NULL)
  AND tr.date >= DATE '2017-01-01' AND tr.date < DATE '2017-07-01'
GROUP BY 1
ORDER BY missed_trips, ro.route_id
LIMIT 3
