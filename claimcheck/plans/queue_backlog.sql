-- Per tenant: pending loads and entries, the oldest pending entry, pending loads without lines.
WITH pending AS (
    SELECT HealthPlan, ProcessID, COUNT(*) AS entries, MIN(ID) AS first_id
    FROM batch_queue WHERE IsActive = 1 GROUP BY HealthPlan, ProcessID
)
SELECT HealthPlan, COUNT(*) AS PendingLoads, CAST(SUM(entries) AS BIGINT) AS PendingEntries, MIN(first_id) AS OldestPendingID,
    COUNT(*) FILTER (WHERE NOT EXISTS (
        SELECT 1 FROM claim_lines c WHERE c.HealthPlan = pending.HealthPlan AND c.ProcessID = pending.ProcessID)) AS EmptyLoads
FROM pending
GROUP BY HealthPlan
