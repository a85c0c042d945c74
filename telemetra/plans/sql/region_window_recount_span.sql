, sizes AS (SELECT unnest([5, 10, 60]) AS m),
cells AS (
    SELECT m, time_bucket(to_minutes(m), l.event_ts, TIMESTAMP '1970-01-01') AS ws, region, s._ingested_at::DATE AS d, count(*) AS n
    FROM located l JOIN silver s ON l.truck_id = s.truck_id AND l.event_ts = s.event_ts CROSS JOIN sizes
    GROUP BY ALL
),
spans AS (SELECT m, d, min(ws) AS lo, max(ws) AS hi FROM cells GROUP BY m, d),
stored AS (  -- the windows table after each batch
    SELECT b.d, b.m, lo, hi, ws, region, sum(n) AS pings
    FROM spans b JOIN cells c ON b.m = c.m AND c.d <= b.d GROUP BY ALL
)
SELECT d AS ingest_date, m::INT AS window_minutes, ws::DATE AS window_date, count(*) FILTER (ws BETWEEN lo AND hi) AS recounted_rows,
       sum(pings) FILTER (ws BETWEEN lo AND hi) AS recounted_pings, count(*) FILTER (NOT ws BETWEEN lo AND hi) AS carried_rows
FROM stored GROUP BY d, m, ws::DATE HAVING count(*) FILTER (ws BETWEEN lo AND hi) > 0
