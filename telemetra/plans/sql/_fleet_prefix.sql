-- Shared definitions: raw pings typed, classified, cleaned; latest positions
-- with the default geofence box; every timestamp as a UTC TIMESTAMP.
WITH raw AS (
    SELECT truck_id, latitude, longitude, event_ts, _rescued_data, _source_file,
           timezone('UTC', _ingested_at) AS _ingested_at
    FROM raw_pings
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'),
                                    '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)')
             THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'),
                                    '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)')
             THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon,
        CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(event_ts, '(Z|[+-]\d{2}:\d{2})$') THEN event_ts
                                                ELSE event_ts || '+00:00' END AS TIMESTAMPTZ)) END AS ts
    FROM raw
),
classified AS (
    SELECT *,
        CASE WHEN truck_id IS NULL THEN 'missing truck_id'
             WHEN ts IS NULL THEN 'unparseable event_ts'
             WHEN lat IS NULL OR lon IS NULL THEN 'missing coordinates'
             WHEN NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN 'coordinates out of range'
        END AS reason
    FROM typed
),
valid AS (
    SELECT truck_id, ts AS event_ts, lat AS latitude, lon AS longitude, _source_file, _ingested_at
    FROM classified WHERE reason IS NULL
),
quarantine AS (
    SELECT truck_id, latitude, longitude, event_ts, _rescued_data, _source_file, _ingested_at, reason
    FROM classified WHERE reason IS NOT NULL
),
silver AS (
    SELECT truck_id, event_ts, latitude, longitude, _source_file, _ingested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY truck_id, event_ts
                                     ORDER BY _ingested_at, _source_file, latitude, longitude) AS rn
        FROM valid) WHERE rn = 1
),
dim AS (
    SELECT truck_id, make, model, capacity_lbs, home_depot, region, driver,
           timezone('UTC', updated_at) AS updated_at
    FROM truck_details
),
latest AS (
    SELECT truck_id, event_ts, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC) AS rn FROM silver) WHERE rn = 1
),
positions AS (
    SELECT l.truck_id, l.event_ts, l.latitude, l.longitude, d.make, d.model, d.capacity_lbs, d.home_depot,
           d.region, d.driver,
           (l.latitude BETWEEN 41.80 AND 41.95 AND l.longitude BETWEEN -87.75 AND -87.55) AS in_geofence
    FROM latest l LEFT JOIN dim d ON l.truck_id = d.truck_id
),
located AS (
    SELECT s.truck_id, s.event_ts, coalesce(d.region, 'unknown') AS region
    FROM silver s LEFT JOIN dim d ON s.truck_id = d.truck_id
)
