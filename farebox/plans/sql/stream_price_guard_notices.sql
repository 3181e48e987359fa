WITH updates AS (
    SELECT DISTINCT c.change_id, c.username, c.changed_at, c.final_price IS DISTINCT FROM t.final_price AS refused
    FROM ticket_changes c JOIN (SELECT DISTINCT ticket_id, final_price FROM tickets) t USING (ticket_id)
    WHERE c.op = 'U'
), marked AS (
    SELECT *, coalesce(changed_at > lag(changed_at) OVER w + INTERVAL 1 HOUR, true) AS begins
    FROM updates WINDOW w AS (PARTITION BY username ORDER BY changed_at, change_id)
), bursts AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY username ORDER BY changed_at, change_id
                                             ROWS UNBOUNDED PRECEDING) AS burst
    FROM marked
)
SELECT username, min(changed_at) AS burst_start, max(changed_at) AS burst_end, count(*) AS updates,
       count(*) FILTER (refused) AS refused_prices,
       CASE WHEN count(*) FILTER (refused) > 0
            THEN count(*) FILTER (refused) || ' rows not updated in final_price column due to trigger.' END AS message
FROM bursts GROUP BY username, burst
