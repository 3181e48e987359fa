WITH b AS (SELECT DISTINCT ticket_id, trip_id FROM tickets),
judged AS (
  SELECT trip_id,
    EXISTS (SELECT 1 FROM b JOIN cancellations c ON c.ticket_id = b.ticket_id WHERE b.trip_id = t.trip_id)
    OR EXISTS (
      SELECT 1 FROM b JOIN refunds r ON r.ticket_id = b.ticket_id
      LEFT JOIN payments p ON p.payment_id = r.payment_id LEFT JOIN b paid ON paid.ticket_id = p.ticket_id
      WHERE b.trip_id = t.trip_id AND paid.trip_id IS DISTINCT FROM t.trip_id) AS refused
  FROM trips t WHERE date < DATE '2016-07-01'),
nt AS (SELECT trip_id, COUNT(*) AS n FROM b GROUP BY trip_id),
np AS (SELECT b.trip_id, COUNT(*) AS n FROM payments p JOIN b ON b.ticket_id = p.ticket_id GROUP BY b.trip_id),
nr AS (SELECT b.trip_id, COUNT(*) AS n FROM refunds r JOIN payments p ON p.payment_id = r.payment_id
       JOIN b ON b.ticket_id = p.ticket_id GROUP BY b.trip_id),
nc AS (SELECT trip_id, COUNT(*) AS n FROM cancellations GROUP BY trip_id)
SELECT j.trip_id, j.refused,
  CASE WHEN refused THEN 0 ELSE COALESCE(nt.n, 0) END AS tickets_deleted,
  CASE WHEN refused THEN 0 ELSE COALESCE(np.n, 0) END AS payments_deleted,
  CASE WHEN refused THEN 0 ELSE COALESCE(nr.n, 0) END AS refunds_deleted,
  CASE WHEN refused THEN 0 ELSE COALESCE(nc.n, 0) END AS cancellations_cleared
FROM judged j LEFT JOIN nt ON nt.trip_id = j.trip_id LEFT JOIN np ON np.trip_id = j.trip_id
LEFT JOIN nr ON nr.trip_id = j.trip_id LEFT JOIN nc ON nc.trip_id = j.trip_id
