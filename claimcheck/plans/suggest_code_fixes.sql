WITH used AS (
    SELECT Kind, Code, count(*) AS Lines FROM (
        SELECT DISTINCT r, 'diagnosis' AS Kind, unnest([replace(c, '.', '') FOR c IN
            [PrimaryDiagCode, SecondaryDiagCode, DiagCode3, DiagCode4, DiagCode5]]) AS Code
        FROM (SELECT *, row_number() OVER () AS r FROM claim_lines)
        UNION ALL
        SELECT 0, 'service', substring(trim(ServiceCode, ' '), 1, 5) FROM claim_lines
    ) WHERE Code IS NOT NULL GROUP BY Kind, Code
),
listed AS (
    SELECT DISTINCT 'diagnosis' AS Kind, DiagnosisCode_NoDec AS Code FROM diagnosis_codes WHERE DiagnosisCode_NoDec IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'service', ServiceCode FROM service_codes WHERE ServiceCode IS NOT NULL
),
unknown AS (
    SELECT *, upper(trim(Code, chr(32) || chr(9))) AS meant FROM used ANTI JOIN listed USING (Kind, Code)
    WHERE trim(Code, chr(32) || chr(9)) <> ''
),
options AS (
    SELECT u.Kind, u.Code, l.Code AS Suggestion, damerau_levenshtein(u.meant, l.Code) AS Edits, coalesce(n.Lines, 0) AS uses
    FROM unknown AS u
    JOIN listed AS l ON u.Kind = l.Kind AND damerau_levenshtein(u.meant, l.Code) <= 1
    LEFT JOIN used AS n ON n.Kind = l.Kind AND n.Code = l.Code
),
best AS (
    SELECT * FROM options QUALIFY row_number() OVER (PARTITION BY Kind, Code ORDER BY Edits, uses DESC, Suggestion) = 1
)
SELECT u.Kind, u.Code, u.Lines, b.Suggestion, b.Edits FROM unknown AS u LEFT JOIN best AS b USING (Kind, Code)
