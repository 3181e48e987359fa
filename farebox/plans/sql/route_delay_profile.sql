WITH d AS (
  SELECT ro.route_id, tr.start_time_actual // 60 - ro.scheduled_start_time // 60 AS delay
  FROM trips tr JOIN routes ro ON tr.route_id = ro.route_id
  WHERE tr.start_time_actual IS NOT NULL)
SELECT route_id, CAST(COUNT(*) AS BIGINT) AS trips_measured, CAST(AVG(delay) AS DOUBLE) AS avg_delay_minutes,
       CAST(COUNT(*) FILTER (WHERE delay > 5) AS BIGINT) AS late_trips, CAST(MAX(delay) AS INTEGER) AS max_delay_minutes
FROM d GROUP BY 1
