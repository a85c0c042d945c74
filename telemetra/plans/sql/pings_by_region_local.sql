, w AS (
    SELECT timezone('America/New_York', timezone('UTC',
               make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 600000000))) AS window_start, region
    FROM located
)
SELECT window_start, region, count(*) AS pings FROM w GROUP BY window_start, region
