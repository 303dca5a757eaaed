-- Problems in the tenant duplicate-rule table.
SELECT RuleID, 'no_matching_tenant' AS Issue, CAST(NULL AS VARCHAR) AS Detail FROM tenant_rules r
WHERE NOT EXISTS (SELECT 1 FROM claim_lines c WHERE c.HealthPlan = r.HealthPlan)
UNION
SELECT RuleID, 'unknown_column', k FROM (SELECT RuleID, unnest(KeyColumns) AS k FROM tenant_rules) AS keys
WHERE k IS NULL OR k NOT IN ('NCH_RecordID', 'HealthPlan', 'ProcessID', 'ClaimNumber', 'ClaimLine', 'MemberID', 'DOSFrom',
    'PaidDate', 'ClaimStatus', 'LineOfBusiness', 'ServiceCode', 'ServicePaidAmount', 'AllowedAmount', 'SubmittedAmount',
    'PrimaryDiagCode', 'SecondaryDiagCode', 'DiagCode3', 'DiagCode4', 'DiagCode5', 'PlaceofService', 'BillType', 'LoadedAt')
UNION
SELECT RuleID, 'empty_key', NULL FROM tenant_rules WHERE len(KeyColumns) = 0
UNION
SELECT RuleID, 'duplicate_test_name', NULL FROM tenant_rules r
WHERE (SELECT COUNT(*) FROM tenant_rules o WHERE o.HealthPlan = r.HealthPlan AND o.TestName = r.TestName) > 1
