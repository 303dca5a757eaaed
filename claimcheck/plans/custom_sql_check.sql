-- Per load: lines paid before their service date counted as errors of a zero-threshold rule.
WITH counts AS (
    SELECT HealthPlan, ProcessID, COUNT(*) AS total,
        COUNT(*) FILTER (WHERE PaidDate < DOSFrom) AS errors
    FROM claim_lines GROUP BY HealthPlan, ProcessID
)
SELECT HealthPlan, ProcessID, 'PaidBeforeService_Check' AS TestName,
    CAST(total AS BIGINT) AS TotalCount, CAST(errors AS BIGINT) AS ErrorCount,
    CAST(0 AS DECIMAL(9,4)) AS ThresholdPercentage,
    CAST(CAST((errors * 20000 + total) // (2 * total) AS DECIMAL(18,0)) / 100 AS DECIMAL(9,2)) AS ErrorPercentage,
    CASE WHEN CAST(CAST((errors * 20000 + total) // (2 * total) AS DECIMAL(18,0)) / 100 AS DECIMAL(9,2)) > 0
         THEN 'FAIL' ELSE 'PASS' END AS ResultStatus,
    errors * 100 > 0 AS GateFailed
FROM counts
