-- Per load: arrival spread, and lines more than one hour after the first line.
WITH firsts AS (
    SELECT HealthPlan, ProcessID, MIN(LoadedAt) AS FirstLoadedAt FROM claim_lines GROUP BY HealthPlan, ProcessID
)
SELECT c.HealthPlan, c.ProcessID, f.FirstLoadedAt, MAX(c.LoadedAt) AS LastLoadedAt, COUNT(*) AS Lines,
    COUNT(*) FILTER (WHERE epoch_us(c.LoadedAt) - epoch_us(f.FirstLoadedAt) > 3600000000) AS LateLines,
    CAST(floor((epoch_us(MAX(c.LoadedAt)) - epoch_us(f.FirstLoadedAt)) / 1000000) AS BIGINT) AS MaxDelaySeconds
FROM claim_lines c JOIN firsts f USING (HealthPlan, ProcessID)
GROUP BY c.HealthPlan, c.ProcessID, f.FirstLoadedAt
