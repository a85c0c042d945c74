, c AS (SELECT (SELECT count(*) FROM silver) AS clean, (SELECT count(*) FROM quarantine) AS quarantined)
SELECT clean, quarantined,
       CAST(round(100.0 * quarantined / nullif(clean + quarantined, 0), 1) AS DECIMAL(26, 1)) AS quarantine_pct
FROM c
