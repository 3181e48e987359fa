WITH t AS (SELECT DISTINCT * FROM tickets),
pt AS (
  SELECT tr.trip_id, tr.date, b.capacity, COUNT(*) AS n
  FROM t JOIN trips tr ON t.trip_id = tr.trip_id JOIN buses b ON tr.bus_id = b.bus_id
  WHERE year(tr.date) = 2016 AND isodow(tr.date) IN (6, 7)
  GROUP BY 1, 2, 3),
wk AS (
  SELECT CAST(strftime(date, '%U') AS INTEGER)
           + CASE WHEN dayofweek(make_date(year(date), 1, 1)) = 0 THEN 0 ELSE 1 END AS week_number,
         SUM(n) AS tk, SUM(capacity) AS cap
  FROM pt GROUP BY 1),
r AS (SELECT CAST(week_number AS INTEGER) AS week_number,
             CASE WHEN cap IS NULL OR cap = 0 THEN NULL ELSE CAST(tk AS DOUBLE) / cap END AS load_ratio
      FROM wk)
SELECT week_number, load_ratio FROM r WHERE load_ratio BETWEEN 0.10 AND 0.30 ORDER BY week_number
