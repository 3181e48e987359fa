WITH t AS (SELECT DISTINCT * FROM tickets),
s AS (SELECT trip_id, COUNT(*) AS n FROM t GROUP BY 1)
SELECT tr.trip_id, tr.date, tr.route_id, tr.bus_id, CAST(COALESCE(s.n, 0) AS BIGINT) AS tickets_sold, b.capacity,
       CASE WHEN b.capacity IS NULL OR b.capacity = 0 THEN NULL
            ELSE CAST(COALESCE(s.n, 0) AS DOUBLE) / b.capacity END AS load_factor
FROM trips tr LEFT JOIN s ON tr.trip_id = s.trip_id LEFT JOIN buses b ON tr.bus_id = b.bus_id
