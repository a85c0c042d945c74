, stays AS (
    SELECT truck_id, event_ts AS a, lead(event_ts) OVER (PARTITION BY truck_id ORDER BY event_ts) AS b,
           latitude BETWEEN 41.80 AND 41.95 AND longitude BETWEEN -87.75 AND -87.55 AS inside
    FROM silver
),
days AS (
    SELECT truck_id, a, b, unnest(generate_series(CAST(CAST(a AS DATE) AS TIMESTAMP), b, INTERVAL 1 DAY)) AS day
    FROM stays WHERE inside AND b IS NOT NULL
),
split AS (
    SELECT truck_id, CAST(day AS DATE) AS event_date,
           date_diff('microsecond', greatest(a, day), least(b, day + INTERVAL 1 DAY)) AS micros
    FROM days
)
SELECT truck_id, event_date, sum(micros) / 1000000.0 AS inside_seconds
FROM split GROUP BY truck_id, event_date HAVING sum(micros) > 0
