SELECT row_number() OVER (ORDER BY region ASC NULLS FIRST, truck_id ASC) AS pos,
       truck_id, region, driver, make, latitude, longitude, in_geofence
FROM positions
