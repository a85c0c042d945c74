, sizes AS (SELECT unnest([5, 10, 60]) AS m),
w AS (
    SELECT m, make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % (CAST(m AS BIGINT) * 60000000)) AS window_start, region, truck_id
    FROM located CROSS JOIN sizes
)
SELECT CAST(m AS INTEGER) AS window_minutes, window_start, window_start + to_minutes(m) AS window_end, region,
       count(*) AS pings, count(DISTINCT truck_id) AS trucks
FROM w GROUP BY m, window_start, region
