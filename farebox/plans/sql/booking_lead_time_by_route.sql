WITH t AS (SELECT DISTINCT * FROM tickets),
l AS (SELECT tr.route_id, date_diff('day', t.purchase_date, tr.date) AS lead
      FROM t JOIN trips tr ON t.trip_id = tr.trip_id WHERE tr.route_id IS NOT NULL)
SELECT route_id, CAST(COUNT(*) AS BIGINT) AS tickets, CAST(AVG(lead) AS DOUBLE) AS avg_lead_days,
       CAST(COUNT(*) FILTER (WHERE lead = 0) AS BIGINT) AS same_day_tickets,
       CAST(COUNT(*) FILTER (WHERE lead < 0) AS BIGINT) AS late_purchases
FROM l GROUP BY 1
