-- Verdict rows of the shipped claims suite for every load, written for DuckDB over
-- the tables claim_lines, diagnosis_codes, service_codes and tenant_rules.
-- A plain-SQL statement of what the suite computes: NOT IN for lookups, LEAD for gaps.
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
flags AS (
    SELECT HealthPlan, ProcessID,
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
),
row_counts AS (
    SELECT HealthPlan, ProcessID, COUNT(*) AS total,
        COUNT(*) FILTER (WHERE f1) AS e1, COUNT(*) FILTER (WHERE f2) AS e2, COUNT(*) FILTER (WHERE f3) AS e3,
        COUNT(*) FILTER (WHERE f4) AS e4, COUNT(*) FILTER (WHERE f5) AS e5, COUNT(*) FILTER (WHERE f6) AS e6,
        COUNT(*) FILTER (WHERE f7) AS e7, COUNT(*) FILTER (WHERE f8) AS e8, COUNT(*) FILTER (WHERE f9) AS e9
    FROM flags GROUP BY HealthPlan, ProcessID
),
numbered AS (
    SELECT HealthPlan, ProcessID, ClaimNumber,
        CASE WHEN trim(ClaimLine, ' ') = '' THEN 0 ELSE CAST(trim(ClaimLine, ' ') AS INTEGER) END AS n
    FROM claim_lines WHERE ClaimLine IS NOT NULL
),
neighbours AS (
    SELECT HealthPlan, ProcessID, n,
        LEAD(n) OVER (PARTITION BY HealthPlan, ProcessID, ClaimNumber ORDER BY n) AS next_n
    FROM numbered
),
gap_counts AS (
    SELECT HealthPlan, ProcessID, COUNT(*) FILTER (WHERE next_n - n > 1) AS e10
    FROM neighbours GROUP BY HealthPlan, ProcessID
),
fixed AS (
    SELECT r.*, COALESCE(g.e10, 0) AS e10
    FROM row_counts r LEFT JOIN gap_counts g USING (HealthPlan, ProcessID)
),
fixed_rows AS (
    SELECT HealthPlan, ProcessID, total, u.* FROM fixed,
    LATERAL (VALUES
        ('column_null_check', 'PlaceofService_BillType_NullCheck', 5, e1),
        ('column_null_check', 'DX1_DX5_NullCheck', 5, e2),
        ('reference_table_check', 'DX1_DX2_Lookup_Check', 1, e3),
        ('reference_table_check', 'ServiceCode_Lookup_Check', 5, e4),
        ('conditional_value_check', 'PaidClaims_PositivePaidAmount_Check', 5, e5),
        ('conditional_value_check', 'DeniedClaims_ZeroPaidAmount_Check', 5, e6),
        ('conditional_value_check', 'ReverseClaims_NegativeAmount_Check', 5, e7),
        ('conditional_value_check', 'Zero_AllowedAmount_NonZero_PaidAmount_Check', 5, e8),
        ('conditional_value_check', 'Zero_SubmittedAmount_NonZero_PaidAmount_Check', 5, e9),
        ('data_integrity_check', 'Missing_ClaimLines_Check', 0, e10)
    ) AS u(category, test_name, threshold, errors)
),
keyed AS (
    SELECT c.HealthPlan, c.ProcessID, r.RuleID,
        list_transform(r.KeyColumns, lambda k: CASE k
            WHEN 'NCH_RecordID' THEN CAST(c.NCH_RecordID AS VARCHAR)
            WHEN 'HealthPlan' THEN c.HealthPlan
            WHEN 'ProcessID' THEN c.ProcessID
            WHEN 'ClaimNumber' THEN c.ClaimNumber
            WHEN 'ClaimLine' THEN c.ClaimLine
            WHEN 'MemberID' THEN c.MemberID
            WHEN 'DOSFrom' THEN CAST(c.DOSFrom AS VARCHAR)
            WHEN 'PaidDate' THEN CAST(c.PaidDate AS VARCHAR)
            WHEN 'ClaimStatus' THEN c.ClaimStatus
            WHEN 'LineOfBusiness' THEN c.LineOfBusiness
            WHEN 'ServiceCode' THEN c.ServiceCode
            WHEN 'ServicePaidAmount' THEN c.ServicePaidAmount
            WHEN 'AllowedAmount' THEN c.AllowedAmount
            WHEN 'SubmittedAmount' THEN c.SubmittedAmount
            WHEN 'PrimaryDiagCode' THEN c.PrimaryDiagCode
            WHEN 'SecondaryDiagCode' THEN c.SecondaryDiagCode
            WHEN 'DiagCode3' THEN c.DiagCode3
            WHEN 'DiagCode4' THEN c.DiagCode4
            WHEN 'DiagCode5' THEN c.DiagCode5
            WHEN 'PlaceofService' THEN c.PlaceofService
            WHEN 'BillType' THEN c.BillType
            END) AS key_values
    FROM claim_lines c JOIN tenant_rules r ON c.HealthPlan = r.HealthPlan
),
dup_groups AS (
    SELECT HealthPlan, ProcessID, RuleID FROM keyed
    GROUP BY HealthPlan, ProcessID, RuleID, key_values HAVING COUNT(*) > 1
),
dup_counts AS (
    SELECT HealthPlan, ProcessID, RuleID, COUNT(*) AS errors FROM dup_groups GROUP BY ALL
),
tenant_rows AS (
    SELECT f.HealthPlan, f.ProcessID, f.total, 'client_specific_check' AS category,
        r.TestName || '_' || r.HealthPlan AS test_name, r.ThresholdPercentage AS threshold,
        COALESCE(d.errors, 0) AS errors
    FROM row_counts f
    JOIN tenant_rules r ON r.HealthPlan = f.HealthPlan
    LEFT JOIN dup_counts d ON d.HealthPlan = f.HealthPlan AND d.ProcessID = f.ProcessID AND d.RuleID = r.RuleID
),
all_rows AS (
    SELECT HealthPlan, ProcessID, total, category, test_name, CAST(threshold AS DECIMAL(9,4)) AS threshold, errors FROM fixed_rows
    UNION ALL
    SELECT HealthPlan, ProcessID, total, category, test_name, CAST(threshold AS DECIMAL(9,4)), errors FROM tenant_rows
),
verdicts AS (
    SELECT category AS TestCategory, HealthPlan, ProcessID, test_name AS TestName,
        CAST(total AS BIGINT) AS TotalCount, CAST(errors AS BIGINT) AS ErrorCount,
        threshold AS ThresholdPercentage,
        CASE WHEN total = 0 THEN CAST(0 AS DECIMAL(9,2))
             ELSE CAST(CAST((errors * 20000 + total) // (2 * total) AS DECIMAL(18,0)) / 100 AS DECIMAL(9,2)) END AS ErrorPercentage,
        total > 0 AND CAST(errors AS DECIMAL(38,4)) * 100 > threshold * total AS GateFailed
    FROM all_rows
)
SELECT TestCategory, HealthPlan, ProcessID, TestName, TotalCount, ErrorCount, ThresholdPercentage, ErrorPercentage,
    CASE WHEN ErrorPercentage > ThresholdPercentage THEN 'FAIL' ELSE 'PASS' END AS ResultStatus,
    GateFailed
FROM verdicts
