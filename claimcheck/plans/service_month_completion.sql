WITH members AS (
    SELECT HealthPlan AS g, * FROM claim_lines WHERE HealthPlan IS NOT NULL
    UNION ALL
    SELECT NULL AS g, * FROM claim_lines
),
spans AS (
    SELECT g, date_trunc('month', min(LoadedAt)) AS first_month, date_trunc('month', max(LoadedAt)) AS last_month FROM members GROUP BY g
),
arrivals AS (
    SELECT g, DOSFrom, date_trunc('month', min(LoadedAt)) AS arrived
    FROM members WHERE DOSFrom IS NOT NULL GROUP BY g, HealthPlan, ClaimNumber, ClaimLine, DOSFrom
),
kept AS (
    SELECT a.g, date_trunc('month', a.DOSFrom) AS m, date_diff('month', date_trunc('month', a.DOSFrom), a.arrived) AS delay,
           date_diff('month', date_trunc('month', a.DOSFrom), s.last_month) AS age
    FROM arrivals AS a JOIN spans AS s ON a.g IS NOT DISTINCT FROM s.g
    WHERE date_trunc('month', a.DOSFrom) >= s.first_month AND date_trunc('month', a.DOSFrom) <= a.arrived
),
growth AS (
    SELECT g, k, CASE WHEN count_if(delay <= k) = 0 OR count_if(delay <= k + 1) = 0 THEN 1.0
                      ELSE count_if(delay <= k + 1)::DOUBLE / count_if(delay <= k) END AS rate
    FROM kept JOIN range(0, 600) AS r(k) ON age > k GROUP BY g, k
),
received AS (SELECT g, m, age, count(*) AS n FROM kept GROUP BY g, m, age)
SELECT r.g AS HealthPlan, CAST(r.m AS DATE) AS ServiceMonth, r.n AS Received,
       r.n * coalesce(product(w.rate), 1.0) AS Expected, 1.0 / coalesce(product(w.rate), 1.0) AS Completion
FROM received AS r LEFT JOIN growth AS w ON r.g IS NOT DISTINCT FROM w.g AND w.k >= r.age
GROUP BY r.g, r.m, r.n
