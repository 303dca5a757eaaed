-- Rows stored more than once with every column identical.
SELECT HealthPlan, ProcessID, NCH_RecordID, ClaimNumber, ClaimLine, COUNT(*) AS Copies
FROM claim_lines
GROUP BY NCH_RecordID, HealthPlan, ProcessID, ClaimNumber, ClaimLine, MemberID, DOSFrom, PaidDate,
    ClaimStatus, LineOfBusiness, ServiceCode, ServicePaidAmount, AllowedAmount, SubmittedAmount, PrimaryDiagCode,
    SecondaryDiagCode, DiagCode3, DiagCode4, DiagCode5, PlaceofService, BillType, LoadedAt
HAVING COUNT(*) > 1
