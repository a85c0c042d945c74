, w AS (
    SELECT make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 300000000) AS window_start, region
    FROM located
),
per AS (SELECT window_start, region, count(*) AS pings FROM w GROUP BY window_start, region)
SELECT 5 AS window_minutes, count(*) AS rows, coalesce(sum(pings), 0) AS pings FROM per
