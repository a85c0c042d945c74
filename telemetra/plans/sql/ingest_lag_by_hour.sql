, lags AS (
    SELECT date_trunc('hour', _ingested_at) AS ingest_hour,
           (epoch_us(_ingested_at) - epoch_us(event_ts)) / 1000000.0 AS lag
    FROM valid
)
SELECT ingest_hour, count(*) AS pings, count(*) FILTER (WHERE lag > 3600) AS late_pings,
       CAST(max(lag) AS DOUBLE) AS max_lag_seconds
FROM lags GROUP BY ingest_hour
