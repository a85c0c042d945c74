SELECT _source_file,
       make_timestamp(epoch_us(min(event_ts)) - epoch_us(min(event_ts)) % 300000000) AS lo,
       make_timestamp(epoch_us(max(event_ts)) - epoch_us(max(event_ts)) % 300000000 + 300000000) AS hi
FROM silver GROUP BY _source_file
