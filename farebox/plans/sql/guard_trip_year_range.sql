SELECT trip_id, date FROM trips WHERE year(date) < 2016 OR year(date) > 2017
