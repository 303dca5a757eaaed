-- Claim lines of a tenant found in two or more loads.
SELECT HealthPlan, ClaimNumber, ClaimLine, COUNT(DISTINCT ProcessID) AS Loads, COUNT(*) AS Lines,
    MIN(LoadedAt) AS FirstLoadedAt, MAX(LoadedAt) AS LastLoadedAt
FROM claim_lines
GROUP BY HealthPlan, ClaimNumber, ClaimLine
HAVING COUNT(DISTINCT ProcessID) >= 2
