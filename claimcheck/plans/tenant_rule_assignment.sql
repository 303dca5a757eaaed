-- Each load matched with the tenant duplicate rules whose tenant equals its own exactly.
SELECT l.HealthPlan, l.ProcessID, r.RuleID, r.TestName || '_' || r.HealthPlan AS TestName
FROM (SELECT DISTINCT HealthPlan, ProcessID FROM claim_lines) l
JOIN tenant_rules r ON r.HealthPlan = l.HealthPlan
