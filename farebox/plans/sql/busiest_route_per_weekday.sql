WITH t AS (SELECT DISTINCT * FROM tickets),
c AS (
  SELECT ro.route_id, w.name AS weekday_name, COUNT(*) AS tickets_sold
  FROM t JOIN trips tr ON t.trip_id = tr.trip_id
         JOIN routes ro ON tr.route_id = ro.route_id
         JOIN weekdays w ON ro.weekday_id = w.weekday_id
  WHERE tr.date BETWEEN DATE '2016-06-01' AND DATE '2016-08-31'
    AND tr.start_time_actual BETWEEN 50400 AND 72000
    AND w.name IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday')
  GROUP BY 1, 2)
SELECT route_id, weekday_name, CAST(tickets_sold AS BIGINT) AS tickets_sold FROM c
QUALIFY row_number() OVER (PARTITION BY weekday_name ORDER BY tickets_sold DESC, route_id) = 1
ORDER BY weekday_name
