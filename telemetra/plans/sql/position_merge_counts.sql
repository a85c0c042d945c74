, split AS (SELECT *, _ingested_at < TIMESTAMP '2026-11-06 00:00:00' AS early FROM silver),
side AS (SELECT early, truck_id, max(event_ts) AS event_ts FROM split GROUP BY early, truck_id),
t AS (SELECT * FROM side WHERE early),
s AS (SELECT * FROM side WHERE NOT early)
SELECT count(*) FILTER (WHERE t.truck_id IS NULL) AS inserted,
       count(*) FILTER (WHERE t.truck_id IS NOT NULL AND s.event_ts > t.event_ts) AS updated
FROM s LEFT JOIN t ON t.truck_id = s.truck_id
