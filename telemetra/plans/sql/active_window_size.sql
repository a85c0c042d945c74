SELECT 10 AS window_minutes WHERE EXISTS (SELECT 1 FROM silver)
