SELECT count(*) AS trucks, count(*) FILTER (WHERE in_geofence) AS in_geofence FROM positions
