SELECT truck_id, driver, region, home_depot, make, model,
       timezone('America/New_York', timezone('UTC', event_ts)) AS last_ping_et,
       latitude, longitude, in_geofence
FROM positions
