-- Every claim line, unchanged (the unscoped batch scan).
SELECT NCH_RecordID, HealthPlan, ProcessID, ClaimNumber, ClaimLine, MemberID, DOSFrom, PaidDate, ClaimStatus,
    LineOfBusiness, ServiceCode, ServicePaidAmount, AllowedAmount, SubmittedAmount, PrimaryDiagCode,
    SecondaryDiagCode, DiagCode3, DiagCode4, DiagCode5, PlaceofService, BillType, LoadedAt
FROM claim_lines
