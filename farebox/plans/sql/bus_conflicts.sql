WITH busy AS (
    SELECT trip_id, bus_id, epoch(date) + scheduled_start_time AS begins,
           epoch(date) + scheduled_end_time
               + CASE WHEN scheduled_end_time <= scheduled_start_time THEN 86400 ELSE 0 END AS ends
    FROM trips JOIN routes USING (route_id)
    WHERE bus_id IS NOT NULL
)
SELECT a.trip_id, a.bus_id, count(*) AS conflicts
FROM busy a JOIN busy b ON a.bus_id = b.bus_id AND a.trip_id <> b.trip_id AND a.begins < b.ends AND b.begins < a.ends
GROUP BY ALL
