SELECT truck_id, latitude, longitude, in_geofence FROM positions
