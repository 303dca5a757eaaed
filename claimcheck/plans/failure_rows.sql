-- Offending lines of every row rule whose logged result for the load is FAIL.
WITH amounts AS (
    SELECT *,
        CASE WHEN trim(replace(replace(ServicePaidAmount, '$', ''), ',', ''), ' ') = '' THEN CAST(0 AS DECIMAL(19,4))
             ELSE CAST(trim(replace(replace(ServicePaidAmount, '$', ''), ',', ''), ' ') AS DECIMAL(19,4)) END AS paid,
        CASE WHEN trim(replace(replace(AllowedAmount, '$', ''), ',', ''), ' ') = '' THEN CAST(0 AS DECIMAL(19,4))
             ELSE CAST(trim(replace(replace(AllowedAmount, '$', ''), ',', ''), ' ') AS DECIMAL(19,4)) END AS allowed,
        CASE WHEN trim(replace(replace(SubmittedAmount, '$', ''), ',', ''), ' ') = '' THEN CAST(0 AS DECIMAL(19,4))
             ELSE CAST(trim(replace(replace(SubmittedAmount, '$', ''), ',', ''), ' ') AS DECIMAL(19,4)) END AS submitted
    FROM claim_lines
),
errors AS (
    SELECT a.*, u.category, u.test_name, u.threshold
    FROM amounts a,
    LATERAL (VALUES
        ('column_null_check', 'PlaceofService_BillType_NullCheck', 5,
            COALESCE(PlaceofService IS NULL AND BillType IS NULL, FALSE)),
        ('column_null_check', 'DX1_DX5_NullCheck', 5,
            COALESCE(PrimaryDiagCode IS NULL AND SecondaryDiagCode IS NULL AND DiagCode3 IS NULL
                     AND DiagCode4 IS NULL AND DiagCode5 IS NULL, FALSE)),
        ('reference_table_check', 'DX1_DX2_Lookup_Check', 1,
            COALESCE(replace(PrimaryDiagCode, '.', '') NOT IN (SELECT DiagnosisCode_NoDec FROM diagnosis_codes)
                     AND replace(SecondaryDiagCode, '.', '') NOT IN (SELECT DiagnosisCode_NoDec FROM diagnosis_codes), FALSE)),
        ('reference_table_check', 'ServiceCode_Lookup_Check', 5,
            COALESCE(left(trim(ServiceCode, ' '), 5) NOT IN (SELECT ServiceCode FROM service_codes), FALSE)),
        ('conditional_value_check', 'PaidClaims_PositivePaidAmount_Check', 5,
            COALESCE(ClaimStatus IN ('PAID', 'P') AND paid < 0, FALSE)),
        ('conditional_value_check', 'DeniedClaims_ZeroPaidAmount_Check', 5,
            COALESCE(ClaimStatus IN ('DENIED', 'D') AND paid <> 0, FALSE)),
        ('conditional_value_check', 'ReverseClaims_NegativeAmount_Check', 5,
            COALESCE(ClaimStatus IN ('REVERSED', 'R') AND paid > 0, FALSE)),
        ('conditional_value_check', 'Zero_AllowedAmount_NonZero_PaidAmount_Check', 5,
            COALESCE(allowed = 0 AND paid <> 0, FALSE)),
        ('conditional_value_check', 'Zero_SubmittedAmount_NonZero_PaidAmount_Check', 5,
            COALESCE(submitted = 0 AND paid <> 0, FALSE))
    ) AS u(category, test_name, threshold, is_error)
    WHERE u.is_error
),
totals AS (
    SELECT HealthPlan, ProcessID, COUNT(*) AS total FROM claim_lines GROUP BY HealthPlan, ProcessID
),
failed AS (
    SELECT e.HealthPlan, e.ProcessID, e.test_name
    FROM errors e JOIN totals t USING (HealthPlan, ProcessID)
    GROUP BY e.HealthPlan, e.ProcessID, e.test_name, e.threshold, t.total
    HAVING CAST(CAST((COUNT(*) * 20000 + t.total) // (2 * t.total) AS DECIMAL(18,0)) / 100 AS DECIMAL(9,2))
           > CAST(e.threshold AS DECIMAL(9,4))
)
SELECT e.HealthPlan, e.ProcessID, 'claims' AS ModelName, e.category AS TestCategory, e.test_name AS TestName,
    e.NCH_RecordID, e.ClaimNumber, e.ClaimLine, e.MemberID, e.DOSFrom, e.PaidDate, e.ClaimStatus, e.LineOfBusiness,
    e.ServiceCode, e.ServicePaidAmount, e.PrimaryDiagCode, e.SecondaryDiagCode
FROM errors e
JOIN failed f ON f.HealthPlan = e.HealthPlan AND f.ProcessID = e.ProcessID AND f.test_name = e.test_name
