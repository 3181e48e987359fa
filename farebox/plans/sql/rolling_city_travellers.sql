SELECT c.city_state_id, d.day, count(DISTINCT c.customer_id) AS travellers
FROM (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2017-12-31', INTERVAL 1 DAY)) AS DATE) AS day) d
JOIN trips p ON p.date BETWEEN d.day - 27 AND d.day
JOIN tickets t USING (trip_id)
JOIN customers c USING (customer_id)
GROUP BY c.city_state_id, d.day
