SELECT s.truck_id, count(*) AS pings, max(s.event_ts) AS last_event_ts
FROM silver s WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.truck_id = s.truck_id)
GROUP BY s.truck_id
