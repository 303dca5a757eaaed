-- Loads whose lines landed after their last run ended, or never run and not pending.
WITH last_run AS (SELECT HealthPlan, ProcessID, MAX(RunEndTime) AS LastRunEnd FROM run_log GROUP BY ALL),
per_load AS (
    SELECT c.HealthPlan, c.ProcessID, MAX(r.LastRunEnd) AS LastRunEnd,
        COUNT(*) FILTER (WHERE c.LoadedAt > r.LastRunEnd) AS LateLines
    FROM claim_lines c LEFT JOIN last_run r USING (HealthPlan, ProcessID)
    GROUP BY c.HealthPlan, c.ProcessID
)
SELECT HealthPlan, ProcessID, LastRunEnd, CAST(LateLines AS BIGINT) AS LateLines, 'late_lines' AS Reason
FROM per_load WHERE LastRunEnd IS NOT NULL AND LateLines > 0
UNION ALL
SELECT HealthPlan, ProcessID, LastRunEnd, CAST(0 AS BIGINT), 'never_run'
FROM per_load p WHERE LastRunEnd IS NULL AND NOT EXISTS (
    SELECT 1 FROM batch_queue q WHERE q.IsActive = 1 AND q.HealthPlan = p.HealthPlan AND q.ProcessID = p.ProcessID)
