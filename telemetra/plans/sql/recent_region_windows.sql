, w AS (
    SELECT make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 300000000) AS window_start, region, truck_id
    FROM located
),
per AS (
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, region, count(*) AS pings,
           count(DISTINCT truck_id) AS trucks
    FROM w GROUP BY window_start, region
)
SELECT CAST(rank AS INTEGER) AS rank, window_start, window_end, region, pings, trucks FROM (
    SELECT row_number() OVER (ORDER BY window_start DESC, region ASC) AS rank, * FROM per) WHERE rank <= 20
