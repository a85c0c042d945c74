SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS rows FROM silver GROUP BY 1
