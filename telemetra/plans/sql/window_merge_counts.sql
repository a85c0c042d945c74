, region2 AS (
    SELECT coalesce(r.truck_id, d.truck_id) AS truck_id,
           CASE WHEN r.truck_id IS NOT NULL THEN r.region ELSE d.region END AS region
    FROM dim d FULL OUTER JOIN truck_roster r ON r.truck_id = d.truck_id
),
bounds AS (
    SELECT make_timestamp(epoch_us(min(event_ts)) - epoch_us(min(event_ts)) % 300000000) AS lo,
           make_timestamp(epoch_us(max(event_ts)) - epoch_us(max(event_ts)) % 300000000 + 300000000) AS hi
    FROM silver WHERE _ingested_at >= TIMESTAMP '2026-11-06 00:00:00'
),
target AS (
    SELECT DISTINCT make_timestamp(epoch_us(s.event_ts) - epoch_us(s.event_ts) % 300000000) AS window_start,
           coalesce(d.region, 'unknown') AS region
    FROM silver s LEFT JOIN dim d ON d.truck_id = s.truck_id
    WHERE s._ingested_at < TIMESTAMP '2026-11-06 00:00:00'
),
source AS (
    SELECT DISTINCT make_timestamp(epoch_us(s.event_ts) - epoch_us(s.event_ts) % 300000000) AS window_start,
           coalesce(d.region, 'unknown') AS region
    FROM silver s LEFT JOIN region2 d ON d.truck_id = s.truck_id, bounds b
    WHERE s.event_ts >= b.lo AND s.event_ts < b.hi
)
SELECT (SELECT count(*) FROM source s WHERE EXISTS (SELECT 1 FROM target t WHERE t.window_start = s.window_start AND t.region = s.region)) AS updated,
       (SELECT count(*) FROM source s WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.window_start = s.window_start AND t.region = s.region)) AS inserted,
       (SELECT count(*) FROM target t, bounds b WHERE t.window_start >= b.lo AND t.window_start < b.hi
            AND NOT EXISTS (SELECT 1 FROM source s WHERE t.window_start = s.window_start AND t.region = s.region)) AS deleted
