SELECT tr.trip_id, tr.date, tr.route_id, ro.weekday_id AS route_weekday_id,
       CAST(isodow(tr.date) AS INTEGER) AS calendar_weekday
FROM trips tr JOIN routes ro ON tr.route_id = ro.route_id
WHERE ro.weekday_id IS NOT NULL AND isodow(tr.date) <> ro.weekday_id
