, w AS (
    SELECT DISTINCT make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 300000000) AS window_start, region
    FROM located
)
SELECT 'bronze' AS layer, (SELECT count(*) FROM raw) AS rows
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM quarantine)
UNION ALL SELECT 'gold_truck_position', (SELECT count(*) FROM positions)
UNION ALL SELECT 'gold_region_pings', (SELECT count(*) FROM w)
UNION ALL SELECT 'truck_details', (SELECT count(*) FROM dim)
