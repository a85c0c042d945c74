SELECT truck_id, event_ts, latitude, longitude, _source_file, _ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY truck_id, event_ts ORDER BY _source_file, latitude, longitude) AS rn
    FROM valid) WHERE rn = 1
