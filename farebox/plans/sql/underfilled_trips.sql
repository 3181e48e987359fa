WITH t AS (SELECT DISTINCT * FROM tickets),
s AS (SELECT trip_id, COUNT(*) AS n FROM t GROUP BY trip_id)
SELECT tr.trip_id, tr.date, tr.bus_id, CAST(COALESCE(s.n, 0) AS BIGINT) AS tickets_sold, b.capacity,
       CAST(ceil(b.capacity * 0.10) AS INTEGER) AS minimum_required_passengers
FROM trips tr JOIN buses b ON tr.bus_id = b.bus_id
LEFT JOIN s ON s.trip_id = tr.trip_id
WHERE year(tr.date) IN (2016, 2017) AND COALESCE(s.n, 0) < ceil(b.capacity * 0.10)
