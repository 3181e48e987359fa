WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT e.employee_id, e.first_name, e.last_name, CAST(SUM(t.final_price) AS DECIMAL(20,2)) AS TotalRevenue
FROM t JOIN employees e ON t.employee_id = e.employee_id
       JOIN trips tr ON t.trip_id = tr.trip_id
       JOIN routes ro ON tr.route_id = ro.route_id
       JOIN weekdays w ON ro.weekday_id = w.weekday_id
WHERE t.discount_id IS NOT NULL AND year(t.purchase_date) = 2017 AND w.name NOT IN ('Saturday', 'Sunday')
GROUP BY 1, 2, 3
ORDER BY TotalRevenue DESC NULLS LAST, e.employee_id
LIMIT 5
