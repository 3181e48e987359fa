SELECT ticket_id, difference, CASE WHEN difference = 'changed' THEN changed_columns END AS changed_columns
FROM (
    SELECT coalesce(a.ticket_id, b.ticket_id) AS ticket_id, concat_ws(',',
        CASE WHEN a.trip_id IS DISTINCT FROM b.trip_id THEN 'trip_id' END,
        CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
        CASE WHEN a.customer_name IS DISTINCT FROM b.customer_name THEN 'customer_name' END,
        CASE WHEN a.employee_id IS DISTINCT FROM b.employee_id THEN 'employee_id' END,
        CASE WHEN a.purchase_date IS DISTINCT FROM b.purchase_date THEN 'purchase_date' END,
        CASE WHEN a.purchase_time IS DISTINCT FROM b.purchase_time THEN 'purchase_time' END,
        CASE WHEN a.boarding_date IS DISTINCT FROM b.boarding_date THEN 'boarding_date' END,
        CASE WHEN a.boarding_time IS DISTINCT FROM b.boarding_time THEN 'boarding_time' END,
        CASE WHEN a.purchase_location_id IS DISTINCT FROM b.purchase_location_id THEN 'purchase_location_id' END,
        CASE WHEN a.cabin_type_id IS DISTINCT FROM b.cabin_type_id THEN 'cabin_type_id' END,
        CASE WHEN a.discount_id IS DISTINCT FROM b.discount_id THEN 'discount_id' END,
        CASE WHEN a.final_price IS DISTINCT FROM b.final_price THEN 'final_price' END) AS changed_columns,
        CASE WHEN a.ticket_id IS NULL THEN 'added' WHEN b.ticket_id IS NULL THEN 'removed'
             WHEN changed_columns <> '' THEN 'changed' END AS difference
    FROM (SELECT DISTINCT * FROM tickets) a FULL JOIN ({merged}) b USING (ticket_id)
)
WHERE difference IS NOT NULL
