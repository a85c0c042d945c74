, seen AS (
    SELECT *, latitude BETWEEN 41.80 AND 41.95 AND longitude BETWEEN -87.75 AND -87.55 AS inside FROM silver
),
marked AS (
    SELECT *, inside AND NOT coalesce(lag(inside) OVER w, false) AS enters, lead(event_ts) OVER w AS next_ts, lead(inside) OVER w AS stays
    FROM seen WINDOW w AS (PARTITION BY truck_id ORDER BY event_ts)
),
numbered AS (
    SELECT *, sum(enters::INT) OVER (PARTITION BY truck_id ORDER BY event_ts) AS visit FROM marked
)
SELECT truck_id, min(event_ts) AS entered_at, max(event_ts) AS last_inside_at,
       max(CASE WHEN NOT stays THEN next_ts END) AS left_at, count(*) AS pings
FROM numbered WHERE inside GROUP BY truck_id, visit
