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
    SELECT make_timestamp(epoch_us(s.event_ts) - epoch_us(s.event_ts) % 300000000) AS window_start,
           coalesce(d.region, 'unknown') AS region, count(*) AS pings, count(DISTINCT s.truck_id) AS trucks
    FROM silver s LEFT JOIN dim d ON d.truck_id = s.truck_id
    WHERE s._ingested_at < TIMESTAMP '2026-11-06 00:00:00'
    GROUP BY 1, 2
),
source AS (
    SELECT make_timestamp(epoch_us(s.event_ts) - epoch_us(s.event_ts) % 300000000) AS window_start,
           coalesce(d.region, 'unknown') AS region, count(*) AS pings, count(DISTINCT s.truck_id) AS trucks
    FROM silver s LEFT JOIN region2 d ON d.truck_id = s.truck_id, bounds b
    WHERE s.event_ts >= b.lo AND s.event_ts < b.hi
    GROUP BY 1, 2
)
SELECT 5 AS window_minutes, window_start, window_start + INTERVAL 5 MINUTE AS window_end, region, pings, trucks
FROM (SELECT t.* FROM target t, bounds b WHERE NOT (t.window_start >= b.lo AND t.window_start < b.hi)
      UNION ALL SELECT * FROM source)
