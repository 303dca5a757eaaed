-- Failure-detail groups whose summary row is missing or not FAIL.
WITH groups AS (
    SELECT HealthPlan, ProcessID, ModelName, TestName, COUNT(*) AS DetailRows FROM failure_detail GROUP BY ALL
),
status AS (
    SELECT HealthPlan, ProcessID, ModelName, TestName, MAX(ResultStatus) AS SummaryStatus FROM summary_log GROUP BY ALL
)
SELECT g.HealthPlan, g.ProcessID, g.ModelName, g.TestName, g.DetailRows, s.SummaryStatus
FROM groups g LEFT JOIN status s USING (HealthPlan, ProcessID, ModelName, TestName)
WHERE s.SummaryStatus IS NULL OR s.SummaryStatus <> 'FAIL'
