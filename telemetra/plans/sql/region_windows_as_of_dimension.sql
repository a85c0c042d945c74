, changed AS (
    SELECT r.*, d.updated_at, d.truck_id IS NULL AS is_new,
           (d.truck_id IS NOT NULL AND (
               d.make IS DISTINCT FROM r.make OR d.model IS DISTINCT FROM r.model
               OR d.capacity_lbs IS DISTINCT FROM r.capacity_lbs OR d.home_depot IS DISTINCT FROM r.home_depot
               OR d.region IS DISTINCT FROM r.region OR d.driver IS DISTINCT FROM r.driver)) AS differs
    FROM truck_roster r LEFT JOIN dim d ON d.truck_id = r.truck_id
),
versions AS (
    SELECT d.truck_id, d.region, d.updated_at AS valid_from,
           CASE WHEN c.differs THEN TIMESTAMP '2026-11-02 00:00:00' END AS valid_to
    FROM dim d LEFT JOIN changed c ON c.truck_id = d.truck_id
    UNION ALL
    SELECT truck_id, region, TIMESTAMP '2026-11-02 00:00:00', CAST(NULL AS TIMESTAMP) FROM changed WHERE differs OR is_new
),
as_of_region AS (
    SELECT s.truck_id, s.event_ts, coalesce(v.region, 'unknown') AS region
    FROM silver s LEFT JOIN versions v
      ON v.truck_id = s.truck_id AND s.event_ts >= v.valid_from AND (v.valid_to IS NULL OR s.event_ts < v.valid_to)
),
w AS (SELECT make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 300000000) AS window_start, region, truck_id FROM as_of_region)
SELECT 5 AS window_minutes, window_start, window_start + INTERVAL 5 MINUTE AS window_end, region,
       count(*) AS pings, count(DISTINCT truck_id) AS trucks
FROM w GROUP BY window_start, region
