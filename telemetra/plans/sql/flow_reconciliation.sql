SELECT (SELECT count(*) FROM raw) AS bronze_rows,
       (SELECT count(DISTINCT _source_file) FROM raw) AS source_files,
       (SELECT count(*) FROM silver) AS silver_rows,
       (SELECT count(DISTINCT (truck_id, event_ts)) FROM silver) AS silver_keys,
       (SELECT count(*) FROM quarantine) AS quarantine_rows,
       (SELECT count(*) FROM raw) - (SELECT count(*) FROM silver) - (SELECT count(*) FROM quarantine) AS duplicates,
       (SELECT count(*) FROM positions) AS positions,
       (SELECT count(DISTINCT truck_id) FROM silver) AS trucks
