, w AS (
    SELECT make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 600000000) AS window_start, region FROM located
)
SELECT timezone('America/New_York', timezone('UTC', window_start)) AS window_start, region, count(*) AS pings
FROM w GROUP BY w.window_start, region
