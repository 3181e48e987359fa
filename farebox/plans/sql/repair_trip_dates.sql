SELECT trip_id,
       CASE WHEN year(date) NOT BETWEEN 2016 AND 2017 THEN DATE '2016-01-01' ELSE date END AS date,
       route_id, bus_id, start_time_actual
FROM trips
