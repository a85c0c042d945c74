, legs AS (
    SELECT truck_id, CAST(event_ts AS DATE) AS event_date, latitude AS lat, longitude AS lon,
           lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
    FROM silver WINDOW w AS (PARTITION BY truck_id ORDER BY event_ts)
)
SELECT truck_id, event_date, count(*) AS pings,
       coalesce(sum(2 * 6371 * asin(least(1, sqrt(pow(sin(radians(lat - lat0) / 2), 2)
           + cos(radians(lat)) * cos(radians(lat0)) * pow(sin(radians(lon - lon0) / 2), 2)))))
           FILTER (WHERE lat0 IS NOT NULL), 0) AS distance_km
FROM legs GROUP BY truck_id, event_date
