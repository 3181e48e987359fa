WITH moves AS (
    SELECT t.trip_id, t.date AS old_date,
           CAST(t.date + CAST((r.weekday_id - isodow(t.date) + 7) % 7 AS INTEGER) AS DATE) AS new_date
    FROM trips t JOIN routes r ON r.route_id = t.route_id
    WHERE r.weekday_id BETWEEN 1 AND 7 AND r.weekday_id <> isodow(t.date)
)
SELECT trip_id, old_date, new_date,
       bool_and(year(new_date) BETWEEN 2016 AND 2017) OVER (PARTITION BY date_trunc('month', old_date)) AS applied
FROM moves
