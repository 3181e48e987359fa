WITH c AS (
  SELECT ro.route_id, cs.name AS origin_city, w.weekday_id, w.name AS weekday_name, COUNT(*) AS trip_count
  FROM trips tr JOIN routes ro ON tr.route_id = ro.route_id
                JOIN weekdays w ON ro.weekday_id = w.weekday_id
                JOIN cities_states cs ON ro.city_state_id_origin = cs.city_state_id
  WHERE tr.date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'
  GROUP BY 1, 2, 3, 4)
SELECT route_id, origin_city, weekday_id, weekday_name, CAST(trip_count AS BIGINT) AS trip_count FROM c
QUALIFY row_number() OVER (PARTITION BY weekday_id ORDER BY trip_count DESC, route_id) <= 5
