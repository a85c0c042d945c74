SELECT count(*) FILTER (WHERE d.truck_id IS NULL) AS inserted,
       count(*) FILTER (WHERE d.truck_id IS NOT NULL AND (
           d.make IS DISTINCT FROM r.make OR d.model IS DISTINCT FROM r.model
           OR d.capacity_lbs IS DISTINCT FROM r.capacity_lbs OR d.home_depot IS DISTINCT FROM r.home_depot
           OR d.region IS DISTINCT FROM r.region OR d.driver IS DISTINCT FROM r.driver)) AS updated
FROM truck_roster r LEFT JOIN dim d ON d.truck_id = r.truck_id
