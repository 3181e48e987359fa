SELECT * FROM trips
WHERE COALESCE(year(date) IN (2016, 2017), TRUE) AND bus_id IS NOT NULL AND route_id IS NOT NULL
