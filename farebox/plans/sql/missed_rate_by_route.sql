WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT tr.route_id, CAST(COUNT(*) AS BIGINT) AS tickets,
       CAST(COUNT(*) FILTER (WHERE t.boarding_date IS NULL OR t.boarding_time IS NULL) AS BIGINT) AS missed_tickets,
       CAST(COUNT(*) FILTER (WHERE t.boarding_date IS NULL OR t.boarding_time IS NULL) AS DOUBLE) / COUNT(*) AS missed_share
FROM t JOIN trips tr ON t.trip_id = tr.trip_id
WHERE tr.route_id IS NOT NULL
GROUP BY 1
