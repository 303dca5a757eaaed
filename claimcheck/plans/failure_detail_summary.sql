-- Stored failure detail per log key: rows, distinct claims and members.
SELECT HealthPlan, ProcessID, ModelName, TestName, MIN(TestCategory) AS TestCategory, COUNT(*) AS DetailRows,
    COUNT(DISTINCT ClaimNumber) AS Claims, COUNT(DISTINCT MemberID) AS Members
FROM failure_detail
GROUP BY HealthPlan, ProcessID, ModelName, TestName
