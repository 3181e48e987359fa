SELECT 'tickets' AS child_table, 'trip_id' AS child_column, CAST(c.trip_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS orphan_rows
  FROM tickets c WHERE c.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips p WHERE p.trip_id = c.trip_id) GROUP BY c.trip_id
UNION ALL SELECT 'tickets', 'customer_id', CAST(c.customer_id AS VARCHAR), COUNT(*)
  FROM tickets c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id) GROUP BY c.customer_id
UNION ALL SELECT 'tickets', 'employee_id', CAST(c.employee_id AS VARCHAR), COUNT(*)
  FROM tickets c WHERE c.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id) GROUP BY c.employee_id
UNION ALL SELECT 'tickets', 'purchase_location_id', CAST(c.purchase_location_id AS VARCHAR), COUNT(*)
  FROM tickets c WHERE c.purchase_location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations p WHERE p.location_id = c.purchase_location_id) GROUP BY c.purchase_location_id
UNION ALL SELECT 'tickets', 'cabin_type_id', CAST(c.cabin_type_id AS VARCHAR), COUNT(*)
  FROM tickets c WHERE c.cabin_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cabin_types p WHERE p.cabin_type_id = c.cabin_type_id) GROUP BY c.cabin_type_id
UNION ALL SELECT 'tickets', 'discount_id', CAST(c.discount_id AS VARCHAR), COUNT(*)
  FROM tickets c WHERE c.discount_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM discounts p WHERE p.discount_id = c.discount_id) GROUP BY c.discount_id
UNION ALL SELECT 'trips', 'route_id', CAST(c.route_id AS VARCHAR), COUNT(*)
  FROM trips c WHERE c.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM routes p WHERE p.route_id = c.route_id) GROUP BY c.route_id
UNION ALL SELECT 'trips', 'bus_id', CAST(c.bus_id AS VARCHAR), COUNT(*)
  FROM trips c WHERE c.bus_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buses p WHERE p.bus_id = c.bus_id) GROUP BY c.bus_id
UNION ALL SELECT 'routes', 'weekday_id', CAST(c.weekday_id AS VARCHAR), COUNT(*)
  FROM routes c WHERE c.weekday_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM weekdays p WHERE p.weekday_id = c.weekday_id) GROUP BY c.weekday_id
UNION ALL SELECT 'routes', 'city_state_id_origin', CAST(c.city_state_id_origin AS VARCHAR), COUNT(*)
  FROM routes c WHERE c.city_state_id_origin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities_states p WHERE p.city_state_id = c.city_state_id_origin) GROUP BY c.city_state_id_origin
UNION ALL SELECT 'routes', 'city_state_id_destination', CAST(c.city_state_id_destination AS VARCHAR), COUNT(*)
  FROM routes c WHERE c.city_state_id_destination IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities_states p WHERE p.city_state_id = c.city_state_id_destination) GROUP BY c.city_state_id_destination
UNION ALL SELECT 'customers', 'city_state_id', CAST(c.city_state_id AS VARCHAR), COUNT(*)
  FROM customers c WHERE c.city_state_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities_states p WHERE p.city_state_id = c.city_state_id) GROUP BY c.city_state_id
