-- Per load: suspicious dates, with the load's arrival date the UTC date of its first line.
WITH firsts AS (
    SELECT HealthPlan, ProcessID, CAST(timezone('UTC', MIN(LoadedAt)) AS DATE) AS load_date
    FROM claim_lines GROUP BY HealthPlan, ProcessID
)
SELECT c.HealthPlan, c.ProcessID, COUNT(*) AS Lines,
    COUNT(*) FILTER (WHERE c.PaidDate < c.DOSFrom) AS PaidBeforeService,
    COUNT(*) FILTER (WHERE c.PaidDate > f.load_date) AS PaidAfterLoad,
    COUNT(*) FILTER (WHERE c.DOSFrom = DATE '1900-01-01' OR c.PaidDate = DATE '9999-12-31') AS PlaceholderDates,
    COUNT(*) FILTER (WHERE c.DOSFrom IS NULL) AS MissingService
FROM claim_lines c JOIN firsts f USING (HealthPlan, ProcessID)
GROUP BY c.HealthPlan, c.ProcessID
