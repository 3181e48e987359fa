WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT cs.name, CAST(COUNT(*) AS BIGINT) AS trips_total,
       CAST(COUNT(*) FILTER (WHERE c.gender = 'M') AS BIGINT) AS trips_male,
       CAST(COUNT(*) FILTER (WHERE c.gender = 'F') AS BIGINT) AS trips_female
FROM t JOIN trips tr ON t.trip_id = tr.trip_id
       JOIN customers c ON t.customer_id = c.customer_id
       JOIN cities_states cs ON c.city_state_id = cs.city_state_id
WHERE year(tr.date) = 2016
GROUP BY 1
ORDER BY trips_total DESC, cs.name
LIMIT 10
