WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT tr.trip_id, CAST(COUNT(t.customer_id) AS BIGINT) AS registered_count,
       CAST(COUNT(*) - COUNT(t.customer_id) AS BIGINT) AS non_registered_count
FROM t JOIN trips tr ON t.trip_id = tr.trip_id
WHERE tr.date BETWEEN DATE '2017-07-01' AND DATE '2017-12-31'
GROUP BY tr.trip_id
HAVING COUNT(t.customer_id) > COUNT(*) - COUNT(t.customer_id)
