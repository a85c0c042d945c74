, per_key AS (
    SELECT truck_id, event_ts, count(*) AS copies, count(DISTINCT (latitude, longitude)) AS variants
    FROM valid GROUP BY truck_id, event_ts
)
SELECT k.truck_id, k.event_ts, k.copies, k.variants, s.latitude AS kept_latitude, s.longitude AS kept_longitude
FROM per_key k JOIN silver s ON s.truck_id = k.truck_id AND s.event_ts = k.event_ts
WHERE k.variants >= 2
