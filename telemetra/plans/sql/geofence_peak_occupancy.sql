, seen AS (
    SELECT *, latitude BETWEEN 41.80 AND 41.95 AND longitude BETWEEN -87.75 AND -87.55 AS inside FROM silver
),
marked AS (
    SELECT *, inside AND NOT coalesce(lag(inside) OVER w, false) AS enters, lead(event_ts) OVER w AS next_ts, lead(inside) OVER w AS stays
    FROM seen WINDOW w AS (PARTITION BY truck_id ORDER BY event_ts)
),
numbered AS (
    SELECT *, sum(enters::INT) OVER (PARTITION BY truck_id ORDER BY event_ts) AS visit FROM marked
),
visits AS (
    SELECT truck_id, min(event_ts) AS a, coalesce(max(CASE WHEN NOT stays THEN next_ts END), max(event_ts)) AS b
    FROM numbered WHERE inside GROUP BY truck_id, visit
),
moments AS (
    SELECT a AS t FROM visits
    UNION SELECT unnest(generate_series((SELECT min(a)::DATE::TIMESTAMP FROM visits), (SELECT max(b) FROM visits), INTERVAL 1 DAY))
),
counted AS (
    SELECT t, (SELECT count(*) FROM visits WHERE a <= t AND t < b) AS trucks FROM moments
)
SELECT t::DATE AS event_date, max(trucks) AS peak_trucks, arg_min(t, (-trucks, t)) AS peak_at
FROM counted GROUP BY t::DATE HAVING max(trucks) > 0
