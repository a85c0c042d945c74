, hours AS (SELECT DISTINCT date_trunc('hour', _ingested_at) AS ingest_hour FROM raw),
c AS (SELECT date_trunc('hour', _ingested_at) AS ingest_hour, count(*) AS n FROM silver GROUP BY 1),
q AS (SELECT date_trunc('hour', _ingested_at) AS ingest_hour, count(*) AS n FROM quarantine GROUP BY 1)
SELECT h.ingest_hour, coalesce(c.n, 0) AS clean, coalesce(q.n, 0) AS quarantined,
       CAST(round(100.0 * coalesce(q.n, 0) / nullif(coalesce(c.n, 0) + coalesce(q.n, 0), 0), 1) AS DECIMAL(26, 1)) AS quarantine_pct
FROM hours h LEFT JOIN c ON c.ingest_hour = h.ingest_hour LEFT JOIN q ON q.ingest_hour = h.ingest_hour
