WITH states AS (
    SELECT 'before' AS side, * FROM (SELECT DISTINCT * FROM tickets)
    UNION ALL SELECT 'after', * FROM ({merged})
), broken AS (
    SELECT side, ticket_id, unnest([
        CASE WHEN final_price < 0 THEN 'price_nonnegative' END,
        CASE WHEN purchase_date > boarding_date THEN 'purchase_before_boarding' END,
        CASE WHEN purchase_time > 86399 THEN 'purchase_time_valid' END,
        CASE WHEN boarding_time > 86399 THEN 'boarding_time_valid' END,
        CASE WHEN trip_id NOT IN (SELECT trip_id FROM trips) THEN 'trip_exists' END,
        CASE WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'customer_exists' END,
        CASE WHEN employee_id NOT IN (SELECT employee_id FROM employees) THEN 'employee_exists' END,
        CASE WHEN purchase_location_id NOT IN (SELECT location_id FROM locations) THEN 'location_exists' END,
        CASE WHEN cabin_type_id NOT IN (SELECT cabin_type_id FROM cabin_types) THEN 'cabin_type_exists' END,
        CASE WHEN discount_id NOT IN (SELECT discount_id FROM discounts) THEN 'discount_exists' END]) AS rule
    FROM states
), sides AS (
    SELECT rule, ticket_id, bool_or(side = 'before') AS was, bool_or(side = 'after') AS is_now
    FROM broken WHERE rule IS NOT NULL GROUP BY ALL
), names AS (
    SELECT unnest(['price_nonnegative', 'purchase_before_boarding', 'purchase_time_valid', 'boarding_time_valid',
                   'trip_exists', 'customer_exists', 'employee_exists', 'location_exists', 'cabin_type_exists',
                   'discount_exists']) AS rule
)
SELECT rule, count(*) FILTER (was) AS violations_before, count(*) FILTER (was AND NOT is_now) AS repaired,
       count(*) FILTER (is_now AND NOT was) AS broken, count(*) FILTER (is_now) AS violations_after
FROM names LEFT JOIN sides USING (rule) GROUP BY rule
