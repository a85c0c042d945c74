SELECT truck_id,
       (latitude BETWEEN 41.83 AND 41.90 AND longitude BETWEEN -87.70 AND -87.60) AS in_geofence,
       (latitude BETWEEN 41.83 AND 41.90 AND longitude BETWEEN -87.70 AND -87.60) IS DISTINCT FROM in_geofence AS reflagged
FROM positions
