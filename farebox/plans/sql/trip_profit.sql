WITH sold AS (SELECT DISTINCT ticket_id, trip_id, final_price FROM tickets),
money AS (
    SELECT trip_id, final_price AS revenue, 0 AS refunded, 0 AS fuel_cost FROM sold
    UNION ALL
    SELECT s.trip_id, 0, r.amount, 0 FROM refunds r JOIN sold s ON s.ticket_id = r.ticket_id
    WHERE lower(trim(r.status)) = 'processed'
    UNION ALL
    SELECT trip_id, 0, 0, fuel_used * cost_per_gallon FROM fuel_log
)
SELECT t.trip_id, t.route_id,
       coalesce(sum(m.revenue), 0) AS revenue,
       coalesce(sum(m.refunded), 0) AS refunded,
       coalesce(sum(m.fuel_cost), 0) AS fuel_cost,
       coalesce(sum(m.revenue), 0) - coalesce(sum(m.refunded), 0) - coalesce(sum(m.fuel_cost), 0) AS profit
FROM trips t LEFT JOIN money m ON m.trip_id = t.trip_id
GROUP BY t.trip_id, t.route_id
