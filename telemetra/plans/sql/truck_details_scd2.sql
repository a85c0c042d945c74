, cmp AS (
    SELECT d.*, r.truck_id AS r_id, r.make AS r_make, r.model AS r_model, r.capacity_lbs AS r_capacity_lbs,
           r.home_depot AS r_home_depot, r.region AS r_region, r.driver AS r_driver,
           (r.truck_id IS NOT NULL AND (
               d.make IS DISTINCT FROM r.make OR d.model IS DISTINCT FROM r.model
               OR d.capacity_lbs IS DISTINCT FROM r.capacity_lbs OR d.home_depot IS DISTINCT FROM r.home_depot
               OR d.region IS DISTINCT FROM r.region OR d.driver IS DISTINCT FROM r.driver)) AS changed
    FROM dim d LEFT JOIN truck_roster r ON r.truck_id = d.truck_id
)
SELECT truck_id, make, model, capacity_lbs, home_depot, region, driver, updated_at AS valid_from,
       CASE WHEN changed THEN TIMESTAMP '2026-11-02 00:00:00' END AS valid_to, NOT changed AS is_current
FROM cmp
UNION ALL
SELECT r_id, r_make, r_model, r_capacity_lbs, r_home_depot, r_region, r_driver, TIMESTAMP '2026-11-02 00:00:00',
       CAST(NULL AS TIMESTAMP), true
FROM cmp WHERE changed
UNION ALL
SELECT r.truck_id, r.make, r.model, r.capacity_lbs, r.home_depot, r.region, r.driver,
       TIMESTAMP '2026-11-02 00:00:00', CAST(NULL AS TIMESTAMP), true
FROM truck_roster r WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.truck_id = r.truck_id)
