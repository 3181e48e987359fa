WITH c AS (SELECT DISTINCT change_id, changed_at FROM ticket_changes),
w AS (SELECT change_id, changed_at,
             max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier
      FROM c)
SELECT change_id, changed_at, latest_earlier,
       CAST(floor((epoch_us(latest_earlier) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM w WHERE changed_at < latest_earlier
