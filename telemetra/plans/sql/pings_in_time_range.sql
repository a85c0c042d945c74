SELECT truck_id, event_ts, latitude, longitude FROM silver
WHERE event_ts >= TIMESTAMP '2026-11-01 04:00:00' AND event_ts < TIMESTAMP '2026-11-01 08:00:00'
