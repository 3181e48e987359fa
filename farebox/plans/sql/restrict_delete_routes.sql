SELECT r.route_id, tr.trip_id
FROM routes r JOIN trips tr ON tr.route_id = r.route_id
WHERE r.weekday_id IS NULL OR r.city_state_id_origin = r.city_state_id_destination
