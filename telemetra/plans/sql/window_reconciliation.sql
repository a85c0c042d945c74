, sizes AS (SELECT unnest([5, 10, 60]) AS m),
w AS (
    SELECT m, make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % (CAST(m AS BIGINT) * 60000000)) AS window_start, region
    FROM located CROSS JOIN sizes
),
per AS (SELECT m, window_start, region, count(*) AS pings FROM w GROUP BY m, window_start, region)
SELECT CAST(m AS INTEGER) AS window_minutes, count(*) AS rows, sum(pings) AS pings,
       (SELECT count(*) FROM silver) AS silver_rows
FROM per GROUP BY m
