WITH lines AS (
    SELECT *, CASE WHEN trim(ClaimLine, ' ') = '' THEN 0 ELSE CAST(trim(ClaimLine, ' ') AS INT) END AS Line,
        CASE WHEN trim(replace(replace(AllowedAmount, '$', ''), ',', ''), ' ') = '' THEN CAST(0 AS DECIMAL(19,4))
             ELSE CAST(trim(replace(replace(AllowedAmount, '$', ''), ',', ''), ' ') AS DECIMAL(19,4)) END AS Allowed
    FROM claim_lines
), per_load AS (
    SELECT HealthPlan, ProcessID, COUNT(*) AS TotalCount, SUM(Allowed) / COUNT(Allowed) AS Usual FROM lines GROUP BY ALL
), errors AS (
    SELECT HealthPlan, ProcessID, 'Service_Unlisted_Check' AS TestName
    FROM lines
    WHERE NOT EXISTS (FROM service_codes c WHERE c.ServiceCode = left(trim(lines.ServiceCode, ' '), 5) AND c.EffectiveDate <= lines.DOSFrom)
    UNION ALL
    SELECT HealthPlan, ProcessID, 'First_Line_Missing_Check'
    FROM lines
    WHERE ClaimNumber IS NOT NULL
    GROUP BY HealthPlan, ProcessID, ClaimNumber
    HAVING COUNT(*) FILTER (WHERE Line = 1) = 0
    UNION ALL
    SELECT HealthPlan, ProcessID, 'High_Allowed_Check' FROM lines JOIN per_load USING (HealthPlan, ProcessID) WHERE Allowed > 10 * Usual
), counts AS (
    SELECT p.HealthPlan, p.ProcessID, r.TestName, p.TotalCount, COUNT(e.TestName) AS ErrorCount, r.Threshold AS ThresholdPercentage
    FROM per_load p
    CROSS JOIN (VALUES ('Service_Unlisted_Check', 5::DECIMAL(9,4)), ('First_Line_Missing_Check', 5), ('High_Allowed_Check', 1)) r(TestName, Threshold)
    LEFT JOIN errors e ON e.HealthPlan = p.HealthPlan AND e.ProcessID = p.ProcessID AND e.TestName = r.TestName
    GROUP BY ALL
)
SELECT HealthPlan, ProcessID, TestName, TotalCount, ErrorCount, ThresholdPercentage,
    CAST(CAST((ErrorCount * 20000 + TotalCount) // (2 * TotalCount) AS DECIMAL(18,0)) / 100 AS DECIMAL(9,2)) AS ErrorPercentage,
    CASE WHEN (ErrorCount * 20000 + TotalCount) // (2 * TotalCount) > ThresholdPercentage * 100 THEN 'FAIL' ELSE 'PASS' END AS ResultStatus,
    ErrorCount * 100 > ThresholdPercentage * TotalCount AS GateFailed
FROM counts
