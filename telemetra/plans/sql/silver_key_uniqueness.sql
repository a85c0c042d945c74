SELECT count(*) AS rows, count(DISTINCT (truck_id, event_ts)) AS keys FROM silver
