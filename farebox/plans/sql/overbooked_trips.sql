WITH t AS (SELECT DISTINCT * FROM tickets),
s AS (SELECT trip_id, COUNT(*) AS n FROM t GROUP BY 1)
SELECT tr.trip_id, tr.date, tr.bus_id, b.capacity, CAST(COALESCE(s.n, 0) AS BIGINT) AS tickets_sold,
       CAST(COALESCE(s.n, 0) - b.capacity AS BIGINT) AS excess
FROM trips tr JOIN buses b ON tr.bus_id = b.bus_id LEFT JOIN s ON s.trip_id = tr.trip_id
WHERE b.capacity IS NOT NULL AND COALESCE(s.n, 0) > b.capacity
