WITH t AS (SELECT DISTINCT * FROM tickets),
c AS (
  SELECT w.weekday_id, w.name AS weekday_name, l.name AS purchase_location, COUNT(*) AS total_tickets
  FROM t JOIN trips tr ON t.trip_id = tr.trip_id
         JOIN routes ro ON tr.route_id = ro.route_id
         JOIN weekdays w ON ro.weekday_id = w.weekday_id
         JOIN locations l ON t.purchase_location_id = l.location_id
  WHERE t.customer_id IS NULL AND t.purchase_date BETWEEN DATE '2016-01-01' AND DATE '2016-06-30'
    AND ro.weekday_id BETWEEN 1 AND 5
  GROUP BY 1, 2, 3)
SELECT weekday_id, weekday_name, purchase_location, CAST(total_tickets AS BIGINT) AS total_tickets FROM c
QUALIFY row_number() OVER (PARTITION BY weekday_id ORDER BY total_tickets DESC, purchase_location) = 1
ORDER BY weekday_id
