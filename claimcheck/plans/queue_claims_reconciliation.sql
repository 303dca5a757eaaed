-- Queued loads without lines, and loads with lines that were never queued.
WITH queued AS (SELECT HealthPlan, ProcessID, COUNT(*) AS entries FROM batch_queue GROUP BY ALL),
present AS (SELECT HealthPlan, ProcessID, COUNT(*) AS lines FROM claim_lines GROUP BY ALL)
SELECT q.HealthPlan, q.ProcessID, 'queued_without_lines' AS Issue, q.entries AS QueueEntries, CAST(0 AS BIGINT) AS Lines
FROM queued q WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.HealthPlan = q.HealthPlan AND p.ProcessID = q.ProcessID)
UNION ALL
SELECT p.HealthPlan, p.ProcessID, 'lines_never_queued', CAST(0 AS BIGINT), p.lines
FROM present p WHERE NOT EXISTS (SELECT 1 FROM queued q WHERE p.HealthPlan = q.HealthPlan AND p.ProcessID = q.ProcessID)
