-- Tenants' use of listed diagnosis codes on dates when no period of the code was in force.
WITH used AS (
    SELECT DISTINCT r, HealthPlan, DOSFrom, unnest([replace(c, '.', '') FOR c IN
        [PrimaryDiagCode, SecondaryDiagCode, DiagCode3, DiagCode4, DiagCode5]]) AS Code
    FROM (SELECT *, row_number() OVER () AS r FROM claim_lines)
    WHERE DOSFrom <> DATE '1900-01-01'
)
SELECT HealthPlan, Code, COUNT(*) AS Lines, MIN(DOSFrom) AS FirstService, MAX(DOSFrom) AS LastService
FROM used
WHERE Code IN (SELECT DiagnosisCode_NoDec FROM diagnosis_codes)
  AND NOT EXISTS (SELECT 1 FROM diagnosis_codes d WHERE d.DiagnosisCode_NoDec = Code
      AND d.EffectiveDate <= DOSFrom AND (d.TermDate IS NULL OR d.TermDate >= DOSFrom))
GROUP BY HealthPlan, Code
