WITH b AS (SELECT DISTINCT * FROM tickets),
u AS (SELECT * FROM (SELECT DISTINCT * FROM ticket_changes) WHERE op = 'U'
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT b.ticket_id,
  CASE WHEN u.ticket_id IS NULL THEN b.trip_id ELSE u.trip_id END AS trip_id,
  CASE WHEN u.ticket_id IS NULL THEN b.customer_id ELSE u.customer_id END AS customer_id,
  CASE WHEN u.ticket_id IS NULL THEN b.customer_name ELSE u.customer_name END AS customer_name,
  CASE WHEN u.ticket_id IS NULL THEN b.employee_id ELSE u.employee_id END AS employee_id,
  CASE WHEN u.ticket_id IS NULL THEN b.purchase_date ELSE u.purchase_date END AS purchase_date,
  CASE WHEN u.ticket_id IS NULL THEN b.purchase_time ELSE u.purchase_time END AS purchase_time,
  CASE WHEN u.ticket_id IS NULL THEN b.boarding_date ELSE u.boarding_date END AS boarding_date,
  CASE WHEN u.ticket_id IS NULL THEN b.boarding_time ELSE u.boarding_time END AS boarding_time,
  CASE WHEN u.ticket_id IS NULL THEN b.purchase_location_id ELSE u.purchase_location_id END AS purchase_location_id,
  CASE WHEN u.ticket_id IS NULL THEN b.cabin_type_id ELSE u.cabin_type_id END AS cabin_type_id,
  CASE WHEN u.ticket_id IS NULL THEN b.discount_id ELSE u.discount_id END AS discount_id,
  CASE WHEN u.ticket_id IS NULL THEN b.final_price ELSE u.final_price END AS final_price
FROM b LEFT JOIN u ON b.ticket_id = u.ticket_id
