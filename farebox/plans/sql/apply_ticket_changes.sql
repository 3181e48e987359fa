WITH b AS (SELECT DISTINCT * FROM tickets),
c AS (SELECT DISTINCT * FROM ticket_changes),
p AS (
  SELECT c.*,
    COALESCE(last_value(CASE WHEN op = 'I' THEN 1 WHEN op = 'D' THEN 0 END IGNORE NULLS)
               OVER (PARTITION BY c.ticket_id ORDER BY changed_at, change_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             CASE WHEN c.ticket_id IN (SELECT ticket_id FROM b) THEN 1 ELSE 0 END) AS present_before
  FROM c),
e AS (
  SELECT p.*,
    CASE WHEN op = 'I' THEN 1 WHEN op = 'D' THEN 0 ELSE present_before END AS present_after,
    (op = 'I' OR (op = 'U' AND present_before = 1)) AS applies_values,
    (op = 'I' AND present_before = 0) AS sets_price
  FROM p),
last_ev AS (SELECT ticket_id, present_after FROM e
            QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1),
last_vals AS (SELECT * FROM e WHERE applies_values
              QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1),
last_price AS (SELECT ticket_id, final_price FROM e WHERE sets_price
               QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1),
k AS (SELECT ticket_id FROM b UNION SELECT ticket_id FROM c)
SELECT k.ticket_id,
  CASE WHEN v.ticket_id IS NOT NULL THEN v.trip_id ELSE b.trip_id END AS trip_id,
  CASE WHEN v.ticket_id IS NOT NULL THEN v.customer_id ELSE b.customer_id END AS customer_id,
  CASE WHEN v.ticket_id IS NOT NULL THEN v.customer_name ELSE b.customer_name END AS customer_name,
  CASE WHEN v.ticket_id IS NOT NULL THEN v.employee_id ELSE b.employee_id END AS employee_id,
  CASE WHEN v.ticket_id IS NOT NULL THEN v.purchase_date ELSE b.purchase_date END AS purchase_date,
  CASE WHEN v.ticket_id IS NOT NULL THEN v.purchase_time ELSE b.purchase_time END AS purchase_time,
  CASE WHEN v.ticket_id IS NOT NULL THEN v.boarding_date ELSE b.boarding_date END AS boarding_date,
  CASE WHEN v.ticket_id IS NOT NULL THEN v.boarding_time ELSE b.boarding_time END AS boarding_time,
  CASE WHEN v.ticket_id IS NOT NULL THEN v.purchase_location_id ELSE b.purchase_location_id END AS purchase_location_id,
  CASE WHEN v.ticket_id IS NOT NULL THEN v.cabin_type_id ELSE b.cabin_type_id END AS cabin_type_id,
  CASE WHEN v.ticket_id IS NOT NULL THEN v.discount_id ELSE b.discount_id END AS discount_id,
  CASE WHEN lp.ticket_id IS NOT NULL THEN lp.final_price ELSE b.final_price END AS final_price
FROM k LEFT JOIN b ON k.ticket_id = b.ticket_id
LEFT JOIN last_ev le ON k.ticket_id = le.ticket_id
LEFT JOIN last_vals v ON k.ticket_id = v.ticket_id
LEFT JOIN last_price lp ON k.ticket_id = lp.ticket_id
WHERE COALESCE(le.present_after, CASE WHEN b.ticket_id IS NOT NULL THEN 1 ELSE 0 END) = 1
