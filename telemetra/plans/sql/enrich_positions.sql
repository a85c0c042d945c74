SELECT truck_id, event_ts, latitude, longitude, make, model, capacity_lbs, home_depot, region, driver FROM positions
