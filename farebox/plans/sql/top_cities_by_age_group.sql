WITH t AS (SELECT DISTINCT * FROM tickets),
x AS (
  SELECT cs.name, c.customer_id,
         CASE WHEN 2016 - year(c.birth_date) <= 20 THEN '20 or younger'
              WHEN 2016 - year(c.birth_date) BETWEEN 21 AND 35 THEN '21 to 35'
              WHEN 2016 - year(c.birth_date) BETWEEN 36 AND 65 THEN '36 to 65'
              ELSE '65 or older' END AS age_group
  FROM t JOIN trips tr ON t.trip_id = tr.trip_id
         JOIN customers c ON t.customer_id = c.customer_id
         JOIN cities_states cs ON c.city_state_id = cs.city_state_id
  WHERE year(tr.date) = 2016),
g AS (SELECT name, age_group, COUNT(DISTINCT customer_id) AS customers_cnt, COUNT(*) AS trip_cnt
      FROM x GROUP BY 1, 2)
SELECT name, CAST(customers_cnt AS BIGINT) AS customers_cnt, CAST(trip_cnt AS BIGINT) AS trip_cnt, age_group
FROM g
QUALIFY row_number() OVER (PARTITION BY age_group ORDER BY customers_cnt DESC, trip_cnt DESC, name) <= 2
