SELECT truck_id, latitude, longitude, event_ts, _source_file, lat, lon, ts FROM typed
