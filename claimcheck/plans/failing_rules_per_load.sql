-- Per load, the distinct rule names whose stored result is FAIL, sorted.
SELECT HealthPlan, ProcessID, COUNT(DISTINCT TestName) AS FailCount, list_sort(list(DISTINCT TestName)) AS FailingTests
FROM summary_log
WHERE ResultStatus = 'FAIL'
GROUP BY HealthPlan, ProcessID
