, split AS (
    SELECT *, _ingested_at < TIMESTAMP '2026-11-06 00:00:00' AS early FROM valid
),
deduped AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY early, truck_id, event_ts
                                     ORDER BY _source_file, latitude, longitude) AS rn
        FROM split) WHERE rn = 1
)
SELECT s.truck_id, s.event_ts, s.latitude, s.longitude, s._source_file, s._ingested_at
FROM deduped s
WHERE NOT s.early
  AND NOT EXISTS (SELECT 1 FROM deduped t WHERE t.early AND t.truck_id = s.truck_id AND t.event_ts = s.event_ts)
