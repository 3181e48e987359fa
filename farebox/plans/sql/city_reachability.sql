WITH RECURSIVE e AS (
  SELECT DISTINCT city_state_id_origin AS o, city_state_id_destination AS d FROM routes
  WHERE city_state_id_origin <> city_state_id_destination),
r(o, d, legs) AS (
  SELECT o, d, 1 FROM e
  UNION
  SELECT r.o, e.d, r.legs + 1 FROM r JOIN e ON r.d = e.o WHERE r.legs < (SELECT COUNT(*) FROM cities_states) + 1)
SELECT o AS origin_city_id, d AS destination_city_id, CAST(MIN(legs) AS INTEGER) AS min_legs
FROM r WHERE o <> d GROUP BY 1, 2
