-- Each raw status value with its line count, exact and loose (case and trailing spaces ignored) match.
SELECT ClaimStatus, COUNT(*) AS Lines,
    COALESCE(ClaimStatus IN ('PAID', 'P', 'DENIED', 'D', 'REVERSED', 'R'), FALSE) AS ExactMatch,
    COALESCE(lower(rtrim(ClaimStatus, ' ')) IN ('paid', 'p', 'denied', 'd', 'reversed', 'r'), FALSE) AS LooseMatch
FROM claim_lines
GROUP BY ClaimStatus
