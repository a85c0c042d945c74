, split AS (SELECT *, _ingested_at < TIMESTAMP '2026-11-06 00:00:00' AS early FROM silver),
side_latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY early, truck_id ORDER BY event_ts DESC) AS rn FROM split) WHERE rn = 1
),
side AS (
    SELECT l.early, l.truck_id, l.event_ts, l.latitude, l.longitude, d.region,
           (l.latitude BETWEEN 41.80 AND 41.95 AND l.longitude BETWEEN -87.75 AND -87.55) AS in_geofence
    FROM side_latest l LEFT JOIN dim d ON d.truck_id = l.truck_id
),
t AS (SELECT * FROM side WHERE early),
s AS (SELECT * FROM side WHERE NOT early)
SELECT coalesce(t.truck_id, s.truck_id) AS truck_id,
       CASE WHEN take THEN s.event_ts ELSE t.event_ts END AS event_ts,
       CASE WHEN take THEN s.latitude ELSE t.latitude END AS latitude,
       CASE WHEN take THEN s.longitude ELSE t.longitude END AS longitude,
       CASE WHEN take THEN s.region ELSE t.region END AS region,
       CASE WHEN take THEN s.in_geofence ELSE t.in_geofence END AS in_geofence,
       take AS from_source
FROM t FULL OUTER JOIN s ON t.truck_id = s.truck_id,
     LATERAL (SELECT (s.truck_id IS NOT NULL AND (t.truck_id IS NULL OR s.event_ts > t.event_ts)) AS take)
