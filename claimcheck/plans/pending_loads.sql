-- Loads with an active queue entry, each once, with their first active ID and entry count.
SELECT HealthPlan, ProcessID, MIN(ID) AS FirstID, COUNT(*) AS ActiveEntries
FROM batch_queue
WHERE IsActive = 1
GROUP BY HealthPlan, ProcessID
ORDER BY FirstID
