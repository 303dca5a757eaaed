-- Summary rows that no current rule or profiled column would write.
SELECT HealthPlan, ProcessID, ModelName, TestCategory, TestName
FROM summary_log s
WHERE TestName NOT IN ('PlaceofService_BillType_NullCheck', 'DX1_DX5_NullCheck', 'DX1_DX2_Lookup_Check',
        'ServiceCode_Lookup_Check', 'PaidClaims_PositivePaidAmount_Check', 'DeniedClaims_ZeroPaidAmount_Check',
        'ReverseClaims_NegativeAmount_Check', 'Zero_AllowedAmount_NonZero_PaidAmount_Check',
        'Zero_SubmittedAmount_NonZero_PaidAmount_Check', 'Missing_ClaimLines_Check',
        'ColumnProfile_MemberID', 'ColumnProfile_DOSFrom', 'ColumnProfile_PaidDate', 'ColumnProfile_ServiceCode',
        'ColumnProfile_ClaimStatus', 'ColumnProfile_LineOfBusiness', 'ColumnProfile_ServicePaidAmount',
        'ColumnProfile_PrimaryDiagCode')
  AND NOT EXISTS (SELECT 1 FROM tenant_rules r WHERE r.HealthPlan = s.HealthPlan AND r.TestName || '_' || r.HealthPlan = s.TestName)
