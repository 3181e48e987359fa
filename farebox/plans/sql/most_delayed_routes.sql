SELECT ro.route_id,
       CAST(SUM(CASE WHEN tr.start_time_actual // 60 - ro.scheduled_start_time // 60 > 0
                     THEN tr.start_time_actual // 60 - ro.scheduled_start_time // 60 ELSE 0 END) AS BIGINT)
         AS TotalDelayedMinutes
FROM trips tr JOIN routes ro ON tr.route_id = ro.route_id JOIN weekdays w ON ro.weekday_id = w.weekday_id
WHERE year(tr.date) = 2017 AND w.name IN ('Saturday', 'Sunday')
GROUP BY 1
ORDER BY TotalDelayedMinutes DESC, ro.route_id
LIMIT 3
