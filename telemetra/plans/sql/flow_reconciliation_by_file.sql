, r AS (SELECT _source_file, count(*) AS n FROM raw GROUP BY 1),
q AS (SELECT _source_file, count(*) AS n FROM quarantine GROUP BY 1),
v AS (SELECT _source_file, count(*) AS n FROM valid GROUP BY 1),
k AS (SELECT _source_file, count(*) AS n FROM silver GROUP BY 1)
SELECT r._source_file, r.n AS raw_rows, coalesce(q.n, 0) AS quarantined, coalesce(v.n, 0) AS valid_rows,
       coalesce(k.n, 0) AS kept, coalesce(v.n, 0) - coalesce(k.n, 0) AS dropped
FROM r LEFT JOIN q USING (_source_file) LEFT JOIN v USING (_source_file) LEFT JOIN k USING (_source_file)
