, dim2 AS (
    SELECT coalesce(r.truck_id, d.truck_id) AS truck_id,
           CASE WHEN r.truck_id IS NOT NULL THEN r.make ELSE d.make END AS make,
           CASE WHEN r.truck_id IS NOT NULL THEN r.model ELSE d.model END AS model,
           CASE WHEN r.truck_id IS NOT NULL THEN r.capacity_lbs ELSE d.capacity_lbs END AS capacity_lbs,
           CASE WHEN r.truck_id IS NOT NULL THEN r.home_depot ELSE d.home_depot END AS home_depot,
           CASE WHEN r.truck_id IS NOT NULL THEN r.region ELSE d.region END AS region,
           CASE WHEN r.truck_id IS NOT NULL THEN r.driver ELSE d.driver END AS driver
    FROM dim d FULL OUTER JOIN truck_roster r ON r.truck_id = d.truck_id
),
overall AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC) AS rn FROM silver) WHERE rn = 1
)
SELECT o.truck_id, o.event_ts, o.latitude, o.longitude,
       CASE WHEN late THEN d2.make ELSE d1.make END AS make,
       CASE WHEN late THEN d2.model ELSE d1.model END AS model,
       CASE WHEN late THEN d2.capacity_lbs ELSE d1.capacity_lbs END AS capacity_lbs,
       CASE WHEN late THEN d2.home_depot ELSE d1.home_depot END AS home_depot,
       CASE WHEN late THEN d2.region ELSE d1.region END AS region,
       CASE WHEN late THEN d2.driver ELSE d1.driver END AS driver,
       (o.latitude BETWEEN 41.80 AND 41.95 AND o.longitude BETWEEN -87.75 AND -87.55) AS in_geofence
FROM (SELECT *, _ingested_at >= TIMESTAMP '2026-11-06 00:00:00' AS late FROM overall) o
LEFT JOIN dim d1 ON d1.truck_id = o.truck_id
LEFT JOIN dim2 d2 ON d2.truck_id = o.truck_id
