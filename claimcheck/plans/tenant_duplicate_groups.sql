-- Each repeated key group of the tenant duplicate rules, key values as text in key order.
WITH keyed AS (
    SELECT c.HealthPlan, c.ProcessID, r.TestName || '_' || r.HealthPlan AS TestName,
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
            END) AS KeyValues
    FROM claim_lines c JOIN tenant_rules r ON c.HealthPlan = r.HealthPlan
)
SELECT HealthPlan, ProcessID, TestName, KeyValues, COUNT(*) AS LineCount
FROM keyed
GROUP BY HealthPlan, ProcessID, TestName, KeyValues
HAVING COUNT(*) > 1
