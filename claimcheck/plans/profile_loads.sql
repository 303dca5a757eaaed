-- Profile of the eight shipped columns per load: counts, null share, exact distinct count,
-- minimum and maximum in the column's own type written as text (first 30 characters).
WITH per_column AS (
    SELECT HealthPlan, ProcessID, 'ColumnProfile_MemberID' AS TestName, COUNT(*) AS total,
        COUNT(*) - COUNT(MemberID) AS nulls, COUNT(DISTINCT MemberID) AS distinct_values,
        left(CAST(MIN(MemberID) AS VARCHAR), 30) AS min_value, left(CAST(MAX(MemberID) AS VARCHAR), 30) AS max_value
    FROM claim_lines GROUP BY HealthPlan, ProcessID
    UNION ALL
    SELECT HealthPlan, ProcessID, 'ColumnProfile_DOSFrom' AS TestName, COUNT(*) AS total,
        COUNT(*) - COUNT(DOSFrom) AS nulls, COUNT(DISTINCT DOSFrom) AS distinct_values,
        left(CAST(MIN(DOSFrom) AS VARCHAR), 30) AS min_value, left(CAST(MAX(DOSFrom) AS VARCHAR), 30) AS max_value
    FROM claim_lines GROUP BY HealthPlan, ProcessID
    UNION ALL
    SELECT HealthPlan, ProcessID, 'ColumnProfile_PaidDate' AS TestName, COUNT(*) AS total,
        COUNT(*) - COUNT(PaidDate) AS nulls, COUNT(DISTINCT PaidDate) AS distinct_values,
        left(CAST(MIN(PaidDate) AS VARCHAR), 30) AS min_value, left(CAST(MAX(PaidDate) AS VARCHAR), 30) AS max_value
    FROM claim_lines GROUP BY HealthPlan, ProcessID
    UNION ALL
    SELECT HealthPlan, ProcessID, 'ColumnProfile_ServiceCode' AS TestName, COUNT(*) AS total,
        COUNT(*) - COUNT(ServiceCode) AS nulls, COUNT(DISTINCT ServiceCode) AS distinct_values,
        left(CAST(MIN(ServiceCode) AS VARCHAR), 30) AS min_value, left(CAST(MAX(ServiceCode) AS VARCHAR), 30) AS max_value
    FROM claim_lines GROUP BY HealthPlan, ProcessID
    UNION ALL
    SELECT HealthPlan, ProcessID, 'ColumnProfile_ClaimStatus' AS TestName, COUNT(*) AS total,
        COUNT(*) - COUNT(ClaimStatus) AS nulls, COUNT(DISTINCT ClaimStatus) AS distinct_values,
        left(CAST(MIN(ClaimStatus) AS VARCHAR), 30) AS min_value, left(CAST(MAX(ClaimStatus) AS VARCHAR), 30) AS max_value
    FROM claim_lines GROUP BY HealthPlan, ProcessID
    UNION ALL
    SELECT HealthPlan, ProcessID, 'ColumnProfile_LineOfBusiness' AS TestName, COUNT(*) AS total,
        COUNT(*) - COUNT(LineOfBusiness) AS nulls, COUNT(DISTINCT LineOfBusiness) AS distinct_values,
        left(CAST(MIN(LineOfBusiness) AS VARCHAR), 30) AS min_value, left(CAST(MAX(LineOfBusiness) AS VARCHAR), 30) AS max_value
    FROM claim_lines GROUP BY HealthPlan, ProcessID
    UNION ALL
    SELECT HealthPlan, ProcessID, 'ColumnProfile_ServicePaidAmount' AS TestName, COUNT(*) AS total,
        COUNT(*) - COUNT(ServicePaidAmount) AS nulls, COUNT(DISTINCT ServicePaidAmount) AS distinct_values,
        left(CAST(MIN(ServicePaidAmount) AS VARCHAR), 30) AS min_value, left(CAST(MAX(ServicePaidAmount) AS VARCHAR), 30) AS max_value
    FROM claim_lines GROUP BY HealthPlan, ProcessID
    UNION ALL
    SELECT HealthPlan, ProcessID, 'ColumnProfile_PrimaryDiagCode' AS TestName, COUNT(*) AS total,
        COUNT(*) - COUNT(PrimaryDiagCode) AS nulls, COUNT(DISTINCT PrimaryDiagCode) AS distinct_values,
        left(CAST(MIN(PrimaryDiagCode) AS VARCHAR), 30) AS min_value, left(CAST(MAX(PrimaryDiagCode) AS VARCHAR), 30) AS max_value
    FROM claim_lines GROUP BY HealthPlan, ProcessID
)
SELECT HealthPlan, ProcessID, TestName, CAST(total AS BIGINT) AS TotalCount, CAST(nulls AS BIGINT) AS NullCount,
    CASE WHEN total > 0 THEN CAST(nulls AS DOUBLE) / total * 100 ELSE 0.0 END AS NullPercentage,
    CAST(distinct_values AS BIGINT) AS DistinctCount, min_value AS MinValue, max_value AS MaxValue
FROM per_column
