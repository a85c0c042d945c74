SELECT reason, 2 * count(*) AS rows FROM quarantine GROUP BY reason
