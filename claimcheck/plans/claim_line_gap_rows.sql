-- One row per hole in claim-line numbering: the line before the hole and the number of missing lines.
WITH numbered AS (
    SELECT HealthPlan, ProcessID, ClaimNumber,
        CASE WHEN trim(ClaimLine, ' ') = '' THEN 0 ELSE CAST(trim(ClaimLine, ' ') AS INTEGER) END AS n
    FROM claim_lines WHERE ClaimLine IS NOT NULL
),
neighbours AS (
    SELECT HealthPlan, ProcessID, ClaimNumber, n,
        LEAD(n) OVER (PARTITION BY HealthPlan, ProcessID, ClaimNumber ORDER BY n) AS next_n
    FROM numbered
)
SELECT HealthPlan, ProcessID, ClaimNumber, CAST(n AS INTEGER) AS LineBefore, CAST(next_n - n - 1 AS INTEGER) AS MissingLines
FROM neighbours
WHERE next_n - n > 1
