WITH t AS (SELECT DISTINCT * FROM tickets),
c AS (
  SELECT w.name AS WeekdayName, CAST(tr.start_time_actual // 3600 AS INTEGER) AS DepartureHour,
         COUNT(*) AS TicketsSold
  FROM t JOIN trips tr ON t.trip_id = tr.trip_id
         JOIN routes ro ON tr.route_id = ro.route_id
         JOIN weekdays w ON ro.weekday_id = w.weekday_id
  WHERE t.customer_id IS NULL AND year(tr.date) = 2017
    AND w.name NOT IN ('Saturday', 'Sunday') AND tr.start_time_actual > 39600
  GROUP BY 1, 2)
SELECT WeekdayName, DepartureHour, CAST(TicketsSold AS BIGINT) AS TicketsSold FROM c
QUALIFY row_number() OVER (PARTITION BY WeekdayName ORDER BY TicketsSold DESC, DepartureHour) = 1
ORDER BY WeekdayName
