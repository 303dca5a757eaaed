-- The three text amounts of every claim line read as DECIMAL(19,4):
-- '$' and ',' removed, outer spaces trimmed, empty text read as zero.
SELECT NCH_RecordID,
    CASE WHEN trim(replace(replace(ServicePaidAmount, '$', ''), ',', ''), ' ') = '' THEN CAST(0 AS DECIMAL(19,4))
         ELSE CAST(trim(replace(replace(ServicePaidAmount, '$', ''), ',', ''), ' ') AS DECIMAL(19,4)) END AS ServicePaid,
    CASE WHEN trim(replace(replace(AllowedAmount, '$', ''), ',', ''), ' ') = '' THEN CAST(0 AS DECIMAL(19,4))
         ELSE CAST(trim(replace(replace(AllowedAmount, '$', ''), ',', ''), ' ') AS DECIMAL(19,4)) END AS Allowed,
    CASE WHEN trim(replace(replace(SubmittedAmount, '$', ''), ',', ''), ' ') = '' THEN CAST(0 AS DECIMAL(19,4))
         ELSE CAST(trim(replace(replace(SubmittedAmount, '$', ''), ',', ''), ' ') AS DECIMAL(19,4)) END AS Submitted
FROM claim_lines
