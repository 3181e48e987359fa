WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT ro.city_state_id_origin AS origin_city_id, ro.city_state_id_destination AS destination_city_id,
       CAST(date_trunc('month', tr.date) AS DATE) AS month, CAST(COUNT(DISTINCT tr.trip_id) AS BIGINT) AS trips,
       CAST(COUNT(*) AS BIGINT) AS tickets, CAST(SUM(t.final_price) AS DECIMAL(20,2)) AS revenue
FROM t JOIN trips tr ON t.trip_id = tr.trip_id JOIN routes ro ON tr.route_id = ro.route_id
GROUP BY 1, 2, 3
