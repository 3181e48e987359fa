WITH t AS (SELECT DISTINCT * FROM tickets),
c AS (
  SELECT ro.weekday_id, w.name AS weekday_name, ro.scheduled_start_time, SUM(t.final_price) AS rev
  FROM t JOIN trips tr ON t.trip_id = tr.trip_id
         JOIN routes ro ON tr.route_id = ro.route_id
         JOIN weekdays w ON ro.weekday_id = w.weekday_id
  WHERE ro.city_state_id_origin = 1 AND ro.weekday_id BETWEEN 1 AND 5
  GROUP BY 1, 2, 3),
b AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY weekday_id ORDER BY rev DESC NULLS LAST, scheduled_start_time) = 1)
SELECT weekday_name, scheduled_start_time, CAST(rev AS DECIMAL(20,2)) AS Generated_Revenue
FROM b ORDER BY weekday_id
