SELECT truck_id, event_ts, region FROM located
