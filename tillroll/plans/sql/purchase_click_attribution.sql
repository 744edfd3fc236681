WITH purchases AS (
  SELECT *, ROW_NUMBER() OVER () AS row FROM events WHERE event_type = 'purchase'
), credited AS (
  SELECT p.row, MAX(c.ts) AS click_ts
  FROM purchases p JOIN events c ON c.user_id = p.user_id AND c.ts < p.ts AND c.ts >= p.ts - INTERVAL 24 HOURS
  WHERE c.event_type = 'click' GROUP BY 1
)
SELECT p.event_id, p.user_id, p.ts, p.value,
       (SELECT MIN(c.event_id) FROM events c WHERE c.event_type = 'click' AND c.user_id = p.user_id AND c.ts = k.click_ts) AS click_id,
       k.click_ts
FROM purchases p LEFT JOIN credited k ON k.row = p.row
