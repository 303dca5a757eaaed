-- Every claim line with one error flag per shipped row rule (f1 .. f9, in suite order).
WITH amounts AS (
    SELECT *,
        CASE WHEN trim(replace(replace(ServicePaidAmount, '$', ''), ',', ''), ' ') = '' THEN CAST(0 AS DECIMAL(19,4))
             ELSE CAST(trim(replace(replace(ServicePaidAmount, '$', ''), ',', ''), ' ') AS DECIMAL(19,4)) END AS paid,
        CASE WHEN trim(replace(replace(AllowedAmount, '$', ''), ',', ''), ' ') = '' THEN CAST(0 AS DECIMAL(19,4))
             ELSE CAST(trim(replace(replace(AllowedAmount, '$', ''), ',', ''), ' ') AS DECIMAL(19,4)) END AS allowed,
        CASE WHEN trim(replace(replace(SubmittedAmount, '$', ''), ',', ''), ' ') = '' THEN CAST(0 AS DECIMAL(19,4))
             ELSE CAST(trim(replace(replace(SubmittedAmount, '$', ''), ',', ''), ' ') AS DECIMAL(19,4)) END AS submitted
    FROM claim_lines
)
SELECT *,
    COALESCE(PlaceofService IS NULL AND BillType IS NULL, FALSE) AS f1,
    COALESCE(PrimaryDiagCode IS NULL AND SecondaryDiagCode IS NULL AND DiagCode3 IS NULL
             AND DiagCode4 IS NULL AND DiagCode5 IS NULL, FALSE) AS f2,
    COALESCE(replace(PrimaryDiagCode, '.', '') NOT IN (SELECT DiagnosisCode_NoDec FROM diagnosis_codes)
             AND replace(SecondaryDiagCode, '.', '') NOT IN (SELECT DiagnosisCode_NoDec FROM diagnosis_codes), FALSE) AS f3,
    COALESCE(left(trim(ServiceCode, ' '), 5) NOT IN (SELECT ServiceCode FROM service_codes), FALSE) AS f4,
    COALESCE(ClaimStatus IN ('PAID', 'P') AND paid < 0, FALSE) AS f5,
    COALESCE(ClaimStatus IN ('DENIED', 'D') AND paid <> 0, FALSE) AS f6,
    COALESCE(ClaimStatus IN ('REVERSED', 'R') AND paid > 0, FALSE) AS f7,
    COALESCE(allowed = 0 AND paid <> 0, FALSE) AS f8,
    COALESCE(submitted = 0 AND paid <> 0, FALSE) AS f9
FROM amounts
