-- Per tenant: runs, loads run, failures, clock anomalies, mean and longest duration in seconds.
SELECT HealthPlan, COUNT(*) AS Runs, COUNT(DISTINCT ProcessID) AS LoadsRun,
    COUNT(*) FILTER (WHERE ValidationStatus = 'FAIL') AS FailedValidations,
    COUNT(*) FILTER (WHERE ProfilingStatus = 'FAIL') AS FailedProfiles,
    COUNT(*) FILTER (WHERE RunEndTime < RunStartTime) AS NegativeDurations,
    AVG((epoch_us(RunEndTime) - epoch_us(RunStartTime)) / 1000000.0) FILTER (WHERE NOT RunEndTime < RunStartTime) AS AvgDurationSeconds,
    CAST(MAX((epoch_us(RunEndTime) - epoch_us(RunStartTime)) / 1000000) FILTER (WHERE NOT RunEndTime < RunStartTime) AS BIGINT) AS MaxDurationSeconds
FROM run_log
GROUP BY HealthPlan
