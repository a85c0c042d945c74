SELECT in_geofence, count(*) AS trucks FROM positions GROUP BY in_geofence
