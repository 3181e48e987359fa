WITH RECURSIVE m AS (
  SELECT customer_id, 'e:' || lower(trim(email)) AS k FROM customers WHERE email IS NOT NULL
  UNION
  SELECT customer_id, 'p:' || regexp_replace(phone1, '[^0-9]', '', 'g') FROM customers
  WHERE length(regexp_replace(phone1, '[^0-9]', '', 'g')) >= 10),
e AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM m a JOIN m b ON a.k = b.k),
cc(x, y) AS (SELECT x, y FROM e UNION SELECT cc.x, e.y FROM cc JOIN e ON cc.y = e.x),
g AS (SELECT x, MIN(y) AS cluster_id, COUNT(DISTINCT y) AS cluster_size FROM cc GROUP BY x)
SELECT x AS customer_id, cluster_id, CAST(cluster_size AS BIGINT) AS cluster_size FROM g WHERE cluster_size >= 2
