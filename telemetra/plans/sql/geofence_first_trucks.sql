SELECT CAST(rank AS INTEGER) AS rank, truck_id, in_geofence, region FROM (
    SELECT row_number() OVER (ORDER BY in_geofence DESC NULLS LAST, truck_id ASC) AS rank, *
    FROM positions) WHERE rank <= 10
