-- Each run load's latest run (start, then end, FAIL before SUCCESS) and its number of runs.
SELECT HealthPlan, ProcessID, RunStartTime, RunEndTime, ProfilingStatus, ValidationStatus, Runs
FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY HealthPlan, ProcessID) AS Runs,
        ROW_NUMBER() OVER (PARTITION BY HealthPlan, ProcessID ORDER BY RunStartTime DESC, RunEndTime DESC,
            CASE WHEN ValidationStatus = 'FAIL' THEN 0 ELSE 1 END, CASE WHEN ProfilingStatus = 'FAIL' THEN 0 ELSE 1 END) AS rn
    FROM run_log
) AS ranked
WHERE rn = 1
