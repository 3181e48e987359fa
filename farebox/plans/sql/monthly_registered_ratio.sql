WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT monthname(tr.date) AS "Month", CAST(month(tr.date) AS INTEGER) AS MonthNumber,
       CASE WHEN COUNT(*) FILTER (WHERE t.customer_id IS NULL) = 0 THEN NULL
            ELSE CAST(COUNT(t.customer_id) AS DOUBLE) / COUNT(*) FILTER (WHERE t.customer_id IS NULL)
       END AS Ratio_Registered_To_NonRegistered
FROM t JOIN trips tr ON t.trip_id = tr.trip_id
       JOIN routes ro ON tr.route_id = ro.route_id
       JOIN weekdays w ON ro.weekday_id = w.weekday_id
WHERE year(tr.date) = 2017 AND w.name IN ('Saturday', 'Sunday') AND tr.start_time_actual > 39600
GROUP BY monthname(tr.date), month(tr.date)
ORDER BY MonthNumber
