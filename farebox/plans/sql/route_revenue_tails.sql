WITH t AS (SELECT DISTINCT * FROM tickets),
r AS (
  SELECT ro.route_id, SUM(t.final_price) AS total_revenue
  FROM t JOIN trips tr ON t.trip_id = tr.trip_id JOIN routes ro ON tr.route_id = ro.route_id
  WHERE year(t.purchase_date) = 2017
  GROUP BY ro.route_id),
p AS (SELECT *, percent_rank() OVER (ORDER BY total_revenue ASC NULLS FIRST) AS pr FROM r)
SELECT route_id, CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN pr >= 0.9 THEN 'Top 10%' ELSE 'Bottom 10%' END AS revenue_category
FROM p WHERE pr >= 0.9 OR pr <= 0.1
