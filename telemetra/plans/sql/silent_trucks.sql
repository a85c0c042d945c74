SELECT d.truck_id, d.home_depot, d.region, d.driver, l.event_ts AS last_event_ts, l.latitude, l.longitude
FROM dim d LEFT JOIN latest l ON d.truck_id = l.truck_id
CROSS JOIN (SELECT max(_ingested_at) AS now FROM raw)
WHERE l.event_ts IS NULL OR l.event_ts < now - INTERVAL 24 HOUR
