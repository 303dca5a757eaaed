"""Reference SQL: plain DuckDB statements of what the jobs compute, used to test them.

Each statement reads the data set's tables as views named like the tables. Statements
live beside the jobs as ``<job name>.sql``; the per-rule jobs select their rule's rows
from the whole-suite statement.
"""

from __future__ import annotations

from importlib import resources

from claimcheck.plans import claims_suite as cs

# The rule each per-rule job reports, by job name.
RULE_JOB_TEST_NAMES = {
    "rule_place_bill_null": cs.PLACE_BILL_NULL,
    "rule_diag_all_null": cs.DIAG_ALL_NULL,
    "rule_diag_lookup": cs.DIAG_LOOKUP,
    "rule_service_code_lookup": cs.SERVICE_CODE_LOOKUP,
    "rule_paid_negative": cs.PAID_NEGATIVE,
    "rule_denied_nonzero": cs.DENIED_NONZERO,
    "rule_reversed_positive": cs.REVERSED_POSITIVE,
    "rule_zero_allowed_paid": cs.ZERO_ALLOWED_PAID,
    "rule_zero_submitted_paid": cs.ZERO_SUBMITTED_PAID,
    "rule_missing_claim_lines": cs.MISSING_CLAIM_LINES,
}

RULE_COLUMNS = (
    "HealthPlan, ProcessID, TestName, TotalCount, ErrorCount, ThresholdPercentage, ErrorPercentage, "
    "ResultStatus, GateFailed"
)


def _file(name: str) -> str:
    return resources.files("claimcheck.plans").joinpath(f"{name}.sql").read_text()


def _pct(errors: str, total: str) -> str:
    """DuckDB text for a percentage rounded half up to two places, 0.00 for an empty total."""
    return (
        f"CASE WHEN {total} = 0 THEN CAST(0 AS DECIMAL(9,2)) ELSE CAST(CAST(({errors} * 20000 + {total}) // "
        f"(2 * {total}) AS DECIMAL(18,0)) / 100 AS DECIMAL(9,2)) END"
    )


ANY_FLAG = "(f1 OR f2 OR f3 OR f4 OR f5 OR f6 OR f7 OR f8 OR f9)"
FLAG_SUM = "(f1::INT + f2::INT + f3::INT + f4::INT + f5::INT + f6::INT + f7::INT + f8::INT + f9::INT)"


AMOUNTS = """
    SELECT *,
        CASE WHEN trim(replace(replace(ServicePaidAmount, '$', ''), ',', ''), ' ') = '' THEN CAST(0 AS DECIMAL(19,4))
             ELSE CAST(trim(replace(replace(ServicePaidAmount, '$', ''), ',', ''), ' ') AS DECIMAL(19,4)) END AS paid
    FROM claim_lines"""


def _rule_rows(rules: list[tuple[str, str, str]]) -> str:
    """Verdict rows for every load of ``claim_lines`` and each (test name, threshold, error
    predicate over the line and its ``paid`` amount)."""
    counts = ", ".join(f"COUNT(*) FILTER (WHERE COALESCE({pred}, FALSE)) AS e{i}" for i, (_, _, pred) in enumerate(rules))
    values = ", ".join(f"('{name}', {threshold}, e{i})" for i, (name, threshold, _) in enumerate(rules))
    return f"""
        WITH c AS (SELECT HealthPlan, ProcessID, COUNT(*) AS total, {counts} FROM ({AMOUNTS}) AS a GROUP BY HealthPlan, ProcessID),
        r AS (SELECT HealthPlan, ProcessID, total, u.* FROM c,
            LATERAL (VALUES {values}) AS u(test_name, threshold, errors))
        SELECT HealthPlan, ProcessID, test_name AS TestName, CAST(total AS BIGINT) AS TotalCount,
            CAST(errors AS BIGINT) AS ErrorCount, CAST(threshold AS DECIMAL(9,4)) AS ThresholdPercentage,
            {_pct("errors", "total")} AS ErrorPercentage,
            CASE WHEN {_pct("errors", "total")} > threshold THEN 'FAIL' ELSE 'PASS' END AS ResultStatus,
            total > 0 AND errors * 100 > threshold * total AS GateFailed
        FROM r"""


def _loose(column: str) -> str:
    return f"lower(rtrim({column}, ' '))"


_PRIMARY = _loose("replace(PrimaryDiagCode, '.', '')")
_SECONDARY = _loose("replace(SecondaryDiagCode, '.', '')")
_SERVICE = _loose("left(trim(ServiceCode, ' '), 5)")
_DIAG_CODES = f"SELECT {_loose('DiagnosisCode_NoDec')} FROM diagnosis_codes"
_SERVICE_CODES = f"SELECT {_loose('ServiceCode')} FROM service_codes"

LOOSE_LOOKUPS = [
    (cs.DIAG_LOOKUP, "1", f"{_PRIMARY} NOT IN ({_DIAG_CODES}) AND {_SECONDARY} NOT IN ({_DIAG_CODES})"),
    (cs.SERVICE_CODE_LOOKUP, "5", f"{_SERVICE} NOT IN ({_SERVICE_CODES})"),
]

LOOSE_STATUS = [
    (cs.PAID_NEGATIVE, "5", f"{_loose('ClaimStatus')} IN ('paid', 'p') AND paid < 0"),
    (cs.DENIED_NONZERO, "5", f"{_loose('ClaimStatus')} IN ('denied', 'd') AND paid <> 0"),
    (cs.REVERSED_POSITIVE, "5", f"{_loose('ClaimStatus')} IN ('reversed', 'r') AND paid > 0"),
]


def _profile_all_columns() -> str:
    """Profile of all claim columns per load; timestamps as UTC text without trailing zeros."""
    from claimcheck.sources.schemas import CLAIM_LINES

    def text(expr: str, kind: str) -> str:
        if kind == "timestamp":
            return f"regexp_replace(strftime(timezone('UTC', {expr}), '%Y-%m-%d %H:%M:%S.%f'), '\\.?0+$', '')"
        return f"CAST({expr} AS VARCHAR)"

    parts = []
    for f in CLAIM_LINES.fields:
        kind = f.dataType.simpleString()
        c = f.name
        parts.append(
            f"SELECT HealthPlan AS hp, ProcessID AS pid, 'ColumnProfile_{c}' AS TestName, COUNT(*) AS total, "
            f"COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values, "
            f"left({text(f'MIN({c})', kind)}, 30) AS min_value, left({text(f'MAX({c})', kind)}, 30) AS max_value "
            "FROM claim_lines GROUP BY HealthPlan, ProcessID"
        )
    union = " UNION ALL ".join(parts)
    return f"""
        SELECT hp AS HealthPlan, pid AS ProcessID, TestName, CAST(total AS BIGINT) AS TotalCount, CAST(nulls AS BIGINT) AS NullCount,
            CASE WHEN total > 0 THEN CAST(nulls AS DOUBLE) / total * 100 ELSE 0.0 END AS NullPercentage,
            CAST(distinct_values AS BIGINT) AS DistinctCount, min_value AS MinValue, max_value AS MaxValue
        FROM ({union}) AS p"""


def _normalized_duplicates() -> str:
    """Tenant duplicate rules over normalised key values (text trimmed and upper-cased,
    the paid amount read as a decimal, dates and numbers as they are)."""
    from claimcheck.sources.schemas import CLAIM_LINES

    def norm(c: str, kind: str) -> str:
        if c == "ServicePaidAmount":
            return "CAST(a.paid AS VARCHAR)"
        if kind == "string":
            return f"upper(trim(a.{c}, ' '))"
        return f"CAST(a.{c} AS VARCHAR)"

    cases = " ".join(f"WHEN '{f.name}' THEN {norm(f.name, f.dataType.simpleString())}" for f in CLAIM_LINES.fields)
    return f"""
        WITH a AS ({AMOUNTS}),
        keyed AS (SELECT a.HealthPlan, a.ProcessID, r.RuleID, list_transform(r.KeyColumns, lambda k: CASE k {cases} END) AS kv
            FROM a JOIN tenant_rules r ON a.HealthPlan = r.HealthPlan),
        groups AS (SELECT HealthPlan, ProcessID, RuleID FROM keyed GROUP BY HealthPlan, ProcessID, RuleID, kv HAVING COUNT(*) > 1),
        counts AS (SELECT HealthPlan, ProcessID, RuleID, COUNT(*) AS errors FROM groups GROUP BY ALL),
        totals AS (SELECT HealthPlan, ProcessID, COUNT(*) AS total FROM claim_lines GROUP BY ALL),
        rows AS (SELECT t.HealthPlan, t.ProcessID, r.TestName || '_' || r.HealthPlan AS TestName, t.total,
                COALESCE(c.errors, 0) AS errors, r.ThresholdPercentage AS threshold
            FROM totals t JOIN tenant_rules r ON r.HealthPlan = t.HealthPlan
            LEFT JOIN counts c ON c.HealthPlan = t.HealthPlan AND c.ProcessID = t.ProcessID AND c.RuleID = r.RuleID)
        SELECT HealthPlan, ProcessID, TestName, CAST(total AS BIGINT) AS TotalCount, CAST(errors AS BIGINT) AS ErrorCount,
            CAST(threshold AS DECIMAL(9,4)) AS ThresholdPercentage, {_pct("errors", "total")} AS ErrorPercentage,
            CASE WHEN {_pct("errors", "total")} > threshold THEN 'FAIL' ELSE 'PASS' END AS ResultStatus,
            total > 0 AND errors * 100 > threshold * total AS GateFailed
        FROM rows"""


PENDING = "SELECT DISTINCT HealthPlan, ProcessID FROM batch_queue WHERE IsActive = 1"
ALL_LOADS = "SELECT DISTINCT HealthPlan, ProcessID FROM claim_lines"


def _over_loads(statement: str, loads: str) -> str:
    """Rewrite a statement over ``claim_lines`` to read only the lines of ``loads``."""
    head, sep, rest = statement.partition("WITH ")
    scoped = (
        f"WITH chosen AS ({loads}), chosen_lines AS (SELECT c.* FROM claim_lines c "
        "JOIN chosen USING (HealthPlan, ProcessID)), "
    )
    return head + scoped + rest.replace("FROM claim_lines", "FROM chosen_lines")


def _suite_rows(loads: str) -> str:
    """Verdict rows of the listed loads; a load without lines gets every row with zero counts."""
    fixed = ", ".join(f"('{cs.RULE_CATEGORIES[n]}', '{n}', {cs.RULE_THRESHOLDS[n]})" for n in cs.SHIPPED_RULE_NAMES)
    empty = """NOT EXISTS (SELECT 1 FROM claim_lines c WHERE c.HealthPlan = l.HealthPlan AND c.ProcessID = l.ProcessID)"""
    return f"""
        SELECT * FROM ({_over_loads(_file("validate_loads"), loads)}) AS present
        UNION ALL
        SELECT u.category, l.HealthPlan, l.ProcessID, u.test_name, CAST(0 AS BIGINT), CAST(0 AS BIGINT),
            CAST(u.threshold AS DECIMAL(9,4)), CAST(0 AS DECIMAL(9,2)), 'PASS', FALSE
        FROM ({loads}) AS l, (VALUES {fixed}) AS u(category, test_name, threshold) WHERE {empty}
        UNION ALL
        SELECT 'client_specific_check', l.HealthPlan, l.ProcessID, r.TestName || '_' || r.HealthPlan, CAST(0 AS BIGINT),
            CAST(0 AS BIGINT), r.ThresholdPercentage, CAST(0 AS DECIMAL(9,2)), 'PASS', FALSE
        FROM ({loads}) AS l JOIN tenant_rules r ON r.HealthPlan = l.HealthPlan WHERE {empty}"""


def _profile_rows(loads: str) -> str:
    """Profile rows of the listed loads; a load without lines gets zero counts and no extremes."""
    names = ", ".join(f"('{cs.PROFILE_TEST_NAME}_{c}')" for c in cs.PROFILED_COLUMNS)
    return f"""
        SELECT * FROM ({_over_loads("WITH " + _file("profile_loads").split("WITH ", 1)[1], loads)}) AS present
        UNION ALL
        SELECT l.HealthPlan, l.ProcessID, u.TestName, CAST(0 AS BIGINT), CAST(0 AS BIGINT), 0.0, CAST(0 AS BIGINT),
            CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
        FROM ({loads}) AS l, (VALUES {names}) AS u(TestName)
        WHERE NOT EXISTS (SELECT 1 FROM claim_lines c WHERE c.HealthPlan = l.HealthPlan AND c.ProcessID = l.ProcessID)"""


SUMMARY_COLUMNS = (
    "HealthPlan, ProcessID, ModelName, TestCategory, TestName, TotalCount, ErrorCount, ThresholdPercentage, "
    "ErrorPercentage, ResultStatus, NullCount, NullPercentage, DistinctCount, MinValue, MaxValue"
)


def _refreshed_summary(loads: str) -> str:
    """The summary log with the listed loads' rule and profile rows replaced by log key."""
    return f"""
        WITH new_rows AS (
            SELECT HealthPlan, ProcessID, 'claims' AS ModelName, TestCategory, TestName, TotalCount, ErrorCount,
                ThresholdPercentage, ErrorPercentage, ResultStatus, CAST(NULL AS BIGINT) AS NullCount,
                CAST(NULL AS DOUBLE) AS NullPercentage, CAST(NULL AS BIGINT) AS DistinctCount,
                CAST(NULL AS VARCHAR) AS MinValue, CAST(NULL AS VARCHAR) AS MaxValue
            FROM ({_suite_rows(loads)}) AS v
            UNION ALL
            SELECT HealthPlan, ProcessID, 'claims', 'column_profile', TestName, TotalCount, CAST(NULL AS BIGINT),
                CAST(NULL AS DECIMAL(9,4)), CAST(NULL AS DECIMAL(9,2)), CAST(NULL AS VARCHAR), NullCount, NullPercentage,
                DistinctCount, MinValue, MaxValue
            FROM ({_profile_rows(loads)}) AS p)
        SELECT {SUMMARY_COLUMNS} FROM summary_log o
        WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.HealthPlan = o.HealthPlan AND n.ProcessID = o.ProcessID
            AND n.ModelName = o.ModelName AND n.TestName = o.TestName)
        UNION ALL
        SELECT {SUMMARY_COLUMNS} FROM new_rows"""


def _refreshed_detail(loads: str) -> str:
    """Failure detail with the listed loads' shipped-rule detail replaced."""
    names = "', '".join(cs.SHIPPED_RULE_NAMES)
    return f"""
        SELECT * FROM failure_detail o
        WHERE NOT (o.ModelName = 'claims' AND o.TestName IN ('{names}')
            AND EXISTS (SELECT 1 FROM ({loads}) AS l WHERE l.HealthPlan = o.HealthPlan AND l.ProcessID = o.ProcessID))
        UNION ALL
        SELECT * FROM ({_over_loads(_file("failure_rows"), loads)}) AS n"""


def _statuses(loads: str) -> str:
    return f"""
        SELECT HealthPlan, ProcessID, 'SUCCESS' AS ProfilingStatus,
            CASE WHEN bool_or(GateFailed) THEN 'FAIL' ELSE 'SUCCESS' END AS ValidationStatus
        FROM ({_suite_rows(loads)}) AS v GROUP BY HealthPlan, ProcessID"""


def _composed(name: str, suite: str, flags: str) -> str | None:
    """Statements built on the whole-suite statement or on the per-line rule flags."""
    fixed = f"SELECT * FROM ({suite}) AS s WHERE TestCategory <> 'client_specific_check'"
    row_rule_names = "', '".join(cs.ROW_RULE_NAMES)
    statements = {
        "process_pending_queue": _statuses(PENDING),
        "stream_queue_poller": _statuses(PENDING),
        "refreshed_summary_log": _refreshed_summary(PENDING),
        "resume_after_stop": _refreshed_summary(PENDING),
        "backfill_summary_log": _refreshed_summary(ALL_LOADS),
        "refreshed_failure_detail": _refreshed_detail(PENDING),
        "deactivated_queue": f"""
            SELECT ID, HealthPlan, ProcessID, CAST(CASE WHEN EXISTS (SELECT 1 FROM ({PENDING}) AS p
                WHERE p.HealthPlan = q.HealthPlan AND p.ProcessID = q.ProcessID) THEN 0 ELSE IsActive END AS INTEGER) AS IsActive
            FROM batch_queue q""",
        "drain_queue_until_empty": f"""
            WITH firsts AS (SELECT HealthPlan, ProcessID, MIN(ID) AS first_id FROM batch_queue WHERE IsActive = 1 GROUP BY ALL)
            SELECT CAST(ROW_NUMBER() OVER (ORDER BY f.first_id) AS INTEGER) AS Step, s.HealthPlan, s.ProcessID,
                s.ProfilingStatus, s.ValidationStatus
            FROM ({_statuses(PENDING)}) AS s JOIN firsts f USING (HealthPlan, ProcessID)""",
        "loose_lookup_rules": _rule_rows(LOOSE_LOOKUPS),
        "loose_status_amount_rules": _rule_rows(LOOSE_STATUS),
        "profile_all_columns": _profile_all_columns(),
        "stream_validate_arrivals": f"""
            SELECT HealthPlan, ProcessID, TestName, TotalCount, ErrorCount, ThresholdPercentage, ErrorPercentage,
                ResultStatus, GateFailed FROM ({suite}) AS v WHERE TestName IN ('{row_rule_names}')""",
        "stream_profile_running": _file("profile_loads"),
        "profile_drift_between_loads": f"""
            WITH p AS ({_file("profile_loads")}),
            a AS (SELECT HealthPlan, ProcessID, MIN(LoadedAt) AS first_at FROM claim_lines GROUP BY ALL),
            o AS (SELECT p.*, substr(TestName, {len(cs.PROFILE_TEST_NAME) + 2}) AS ColumnName,
                LAG(ProcessID) OVER w AS PrevProcessID, LAG(NullPercentage) OVER w AS PrevNullPercentage,
                LAG(DistinctCount) OVER w AS PrevDistinctCount, ROW_NUMBER() OVER w AS seq
                FROM p JOIN a USING (HealthPlan, ProcessID)
                WINDOW w AS (PARTITION BY HealthPlan, TestName ORDER BY first_at, ProcessID))
            SELECT HealthPlan, ProcessID, ColumnName, PrevProcessID, NullPercentage, PrevNullPercentage,
                DistinctCount, PrevDistinctCount FROM o WHERE seq > 1""",
        "normalized_tenant_duplicates": _normalized_duplicates(),
        "stream_dedup_arrivals": f"SELECT DISTINCT * FROM ({_file('claims_batch_scan')}) AS c",
        "stream_hourly_violation_counts": f"""
            SELECT HealthPlan, time_bucket(INTERVAL 1 HOUR, LoadedAt) AS WindowStart, COUNT(*) AS Lines,
                COUNT(*) FILTER (WHERE {ANY_FLAG}) AS ViolatingLines
            FROM ({flags}) AS f GROUP BY HealthPlan, WindowStart""",
        "stream_late_line_alerts": """
            WITH s AS (SELECT HealthPlan, ProcessID, MIN(LoadedAt) AS start FROM claim_lines GROUP BY ALL)
            SELECT c.HealthPlan, c.ProcessID, c.NCH_RecordID, c.ClaimNumber, c.LoadedAt,
                CAST(floor((epoch_us(c.LoadedAt) - epoch_us(s.start)) / 1000000) AS BIGINT) AS DelaySeconds
            FROM claim_lines c JOIN s USING (HealthPlan, ProcessID)
            WHERE epoch_us(c.LoadedAt) - epoch_us(s.start) > 3600000000""",
        "load_scorecard": f"""
            WITH v AS ({suite}),
            ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY HealthPlan, ProcessID ORDER BY
                CASE WHEN TotalCount > 0 THEN CAST(ErrorCount AS DOUBLE) / TotalCount ELSE 0 END DESC, TestName) AS rn FROM v)
            SELECT HealthPlan, ProcessID, MAX(TotalCount) AS TotalCount, COUNT(*) AS RulesEvaluated,
                COUNT(*) FILTER (WHERE ResultStatus = 'FAIL') AS RulesFailed, COUNT(*) FILTER (WHERE GateFailed) AS GateFailures,
                MAX(TestName) FILTER (WHERE rn = 1) AS WorstTestName, MAX(ErrorPercentage) FILTER (WHERE rn = 1) AS WorstErrorPercentage
            FROM ranked GROUP BY HealthPlan, ProcessID""",
        "tenant_scorecard": f"""
            SELECT HealthPlan, TestName, COUNT(*) AS Loads, COUNT(*) FILTER (WHERE ResultStatus = 'FAIL') AS FailedLoads,
                CAST(SUM(TotalCount) AS BIGINT) AS TotalCount, CAST(SUM(ErrorCount) AS BIGINT) AS ErrorCount,
                {_pct("SUM(ErrorCount)", "SUM(TotalCount)")} AS PooledErrorPercentage
            FROM ({suite}) AS v GROUP BY HealthPlan, TestName""",
        "tenant_monthly_error_trend": f"""
            WITH months AS (SELECT HealthPlan, ProcessID,
                CAST(date_trunc('month', timezone('UTC', MIN(LoadedAt))) AS DATE) AS LoadMonth FROM claim_lines GROUP BY ALL)
            SELECT HealthPlan, LoadMonth, TestName, COUNT(*) AS Loads, CAST(SUM(TotalCount) AS BIGINT) AS TotalCount,
                CAST(SUM(ErrorCount) AS BIGINT) AS ErrorCount, {_pct("SUM(ErrorCount)", "SUM(TotalCount)")} AS ErrorPercentage
            FROM ({suite}) AS v JOIN months USING (HealthPlan, ProcessID) GROUP BY HealthPlan, LoadMonth, TestName""",
        "load_status_matrix": "SELECT HealthPlan, ProcessID, "
        + ", ".join(f"MAX(ResultStatus) FILTER (WHERE TestName = '{n}') AS R{i + 1}" for i, n in enumerate(cs.SHIPPED_RULE_NAMES))
        + f", COUNT(*) FILTER (WHERE ResultStatus = 'FAIL') AS FailedRules FROM ({fixed}) AS v GROUP BY HealthPlan, ProcessID",
        "error_rate_anomalies": f"""
            WITH v AS (SELECT *, CAST(ErrorCount AS DOUBLE) / TotalCount AS ErrorRate FROM ({suite}) AS s WHERE TotalCount > 0),
            stats AS (SELECT HealthPlan, TestName, COUNT(*) AS n, AVG(ErrorRate) AS MeanRate, STDDEV_POP(ErrorRate) AS StdRate
                FROM v GROUP BY ALL)
            SELECT v.HealthPlan, v.ProcessID, v.TestName, v.ErrorRate, s.MeanRate, s.StdRate
            FROM v JOIN stats s USING (HealthPlan, TestName)
            WHERE s.n >= 5 AND s.StdRate > 0 AND abs(v.ErrorRate - s.MeanRate) > 3 * s.StdRate""",
        "rule_threshold_sensitivity": f"""
            SELECT TestName, CAST(t AS INTEGER) AS Threshold,
                COUNT(*) FILTER (WHERE ErrorPercentage > t) AS FailingLoads,
                COUNT(*) FILTER (WHERE TotalCount > 0 AND ErrorCount * 100 > t * TotalCount) AS GateFailingLoads
            FROM ({fixed}) AS v, range(0, 11) AS r(t) GROUP BY TestName, t""",
        "verdict_changes_since_last_run": f"""
            WITH old AS (SELECT DISTINCT HealthPlan, ProcessID, TestName, ResultStatus, ErrorCount, TotalCount
                FROM summary_log WHERE ModelName = 'claims'),
            j AS (SELECT n.*, o.ResultStatus AS OldStatus, o.ErrorCount AS OldErrorCount, o.TotalCount AS OldTotalCount,
                o.TestName IS NOT NULL AS found
                FROM ({suite}) AS n LEFT JOIN old o USING (HealthPlan, ProcessID, TestName)),
            c AS (SELECT *, CASE WHEN NOT found THEN 'new'
                WHEN OldStatus IS DISTINCT FROM ResultStatus THEN 'status'
                WHEN OldErrorCount IS DISTINCT FROM ErrorCount OR OldTotalCount IS DISTINCT FROM TotalCount THEN 'count' END AS Change FROM j)
            SELECT HealthPlan, ProcessID, TestName, Change, OldStatus, ResultStatus AS NewStatus, OldErrorCount,
                ErrorCount AS NewErrorCount, OldTotalCount, TotalCount AS NewTotalCount FROM c WHERE Change IS NOT NULL""",
        "claim_violation_counts": f"""
            SELECT HealthPlan, ProcessID, ClaimNumber, COUNT(*) AS Lines, COUNT(*) FILTER (WHERE {ANY_FLAG}) AS ViolatingLines,
                CAST(SUM({FLAG_SUM}) AS BIGINT) AS Violations
            FROM ({flags}) AS f GROUP BY HealthPlan, ProcessID, ClaimNumber HAVING SUM({FLAG_SUM}) > 0""",
        "top_members_by_violations": f"""
            WITH m AS (SELECT MemberID, COUNT(*) FILTER (WHERE {ANY_FLAG}) AS ViolatingLines, COUNT(*) AS Lines
                FROM ({flags}) AS f WHERE MemberID IS NOT NULL GROUP BY MemberID)
            SELECT CAST(ROW_NUMBER() OVER (ORDER BY ViolatingLines DESC, MemberID) AS INTEGER) AS Rank, MemberID, ViolatingLines, Lines
            FROM m WHERE ViolatingLines > 0 ORDER BY ViolatingLines DESC, MemberID LIMIT 100""",
        "unknown_service_codes_top": f"""
            WITH c AS (SELECT HealthPlan, left(trim(ServiceCode, ' '), 5) AS Code, COUNT(*) AS Lines
                FROM ({flags}) AS f WHERE f4 GROUP BY ALL),
            r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY HealthPlan ORDER BY Lines DESC, Code) AS INTEGER) AS Rank FROM c)
            SELECT HealthPlan, Rank, Code, Lines FROM r WHERE Rank <= 20""",
        "unknown_diagnosis_codes_top": """
            WITH c AS (SELECT replace(PrimaryDiagCode, '.', '') AS Code, COUNT(*) AS Lines, COUNT(DISTINCT HealthPlan) AS Tenants
                FROM claim_lines WHERE PrimaryDiagCode IS NOT NULL
                  AND replace(PrimaryDiagCode, '.', '') NOT IN (SELECT DiagnosisCode_NoDec FROM diagnosis_codes) GROUP BY 1)
            SELECT CAST(ROW_NUMBER() OVER (ORDER BY Lines DESC, Code) AS INTEGER) AS Rank, Code, Lines, Tenants
            FROM c ORDER BY Lines DESC, Code LIMIT 50""",
        "quarantine_violating_lines": f"""
            SELECT NCH_RecordID, HealthPlan, ProcessID, ClaimNumber, ClaimLine,
                list_sort(list_filter([
                    CASE WHEN f1 THEN '{cs.PLACE_BILL_NULL}' END, CASE WHEN f2 THEN '{cs.DIAG_ALL_NULL}' END,
                    CASE WHEN f3 THEN '{cs.DIAG_LOOKUP}' END, CASE WHEN f4 THEN '{cs.SERVICE_CODE_LOOKUP}' END,
                    CASE WHEN f5 THEN '{cs.PAID_NEGATIVE}' END, CASE WHEN f6 THEN '{cs.DENIED_NONZERO}' END,
                    CASE WHEN f7 THEN '{cs.REVERSED_POSITIVE}' END, CASE WHEN f8 THEN '{cs.ZERO_ALLOWED_PAID}' END,
                    CASE WHEN f9 THEN '{cs.ZERO_SUBMITTED_PAID}' END], lambda x: x IS NOT NULL)) AS BrokenRules
            FROM ({flags}) AS f WHERE {ANY_FLAG}""",
        "current_claims": f"""
            WITH v AS (SELECT *, CAST(CASE WHEN trim(ClaimLine, ' ') = '' THEN '0' ELSE trim(ClaimLine, ' ') END AS BIGINT) AS LineNumber
                FROM ({flags}) AS f),
            r AS (SELECT *, rank() OVER (PARTITION BY HealthPlan, ClaimNumber, LineNumber ORDER BY LoadedAt DESC, NCH_RecordID DESC) AS age
                FROM v)
            SELECT DISTINCT HealthPlan, ClaimNumber, LineNumber, ProcessID, NCH_RecordID, LoadedAt, MemberID, DOSFrom, PaidDate, ClaimStatus,
                LineOfBusiness, trim(ServiceCode, ' ') AS ServiceCode, paid AS ServicePaidAmount, allowed AS AllowedAmount,
                submitted AS SubmittedAmount, replace(PrimaryDiagCode, '.', '') AS PrimaryDiagCode,
                replace(SecondaryDiagCode, '.', '') AS SecondaryDiagCode, replace(DiagCode3, '.', '') AS DiagCode3,
                replace(DiagCode4, '.', '') AS DiagCode4, replace(DiagCode5, '.', '') AS DiagCode5, PlaceofService, BillType
            FROM r WHERE (age = 1 OR ClaimNumber IS NULL OR LineNumber IS NULL) AND NOT {ANY_FLAG}""",
        "explain_failures": f"""
            WITH f AS ({flags}), failed AS (SELECT * FROM ({suite}) AS s WHERE ResultStatus = 'FAIL'),
            c AS ({" UNION ALL ".join(f"SELECT HealthPlan, ProcessID, '{t}' AS TestName, '{c}' AS ColumnName, {c} AS Value, COUNT(*) AS Lines, COUNT(*) FILTER (WHERE f{i}) AS Errors FROM f GROUP BY ALL" for i, t in enumerate(cs.ROW_RULE_NAMES, 1) for c in ("LineOfBusiness", "ClaimStatus", "PlaceofService", "BillType", "ServiceCode"))})
            SELECT c.*, (c.Errors / c.Lines) / (failed.ErrorCount / failed.TotalCount) AS Lift
            FROM c JOIN failed USING (HealthPlan, ProcessID, TestName) WHERE c.Errors > 0""",
        "services_paid_twice": f"""
            WITH p AS (SELECT HealthPlan, MemberID, DOSFrom, trim(ServiceCode, ' ') AS Service, ClaimNumber, MAX(paid) AS most
                FROM ({flags}) AS f
                WHERE ClaimStatus IN ('PAID', 'P') AND paid > 0 AND MemberID <> 'UNKNOWN' AND DOSFrom <> DATE '1900-01-01'
                  AND trim(ServiceCode, ' ') <> '' AND ClaimNumber IS NOT NULL
                  AND NOT EXISTS (SELECT 1 FROM claim_lines r WHERE r.HealthPlan = f.HealthPlan AND r.ClaimNumber = f.ClaimNumber
                      AND r.ClaimStatus IN ('REVERSED', 'R'))
                GROUP BY ALL)
            SELECT HealthPlan, MemberID, DOSFrom, Service, list(ClaimNumber ORDER BY ClaimNumber) AS ClaimNumbers, SUM(most) - MAX(most) AS ExtraPaid
            FROM p GROUP BY ALL HAVING COUNT(*) > 1""",
    }
    return statements.get(name)


def reference_sql(name: str) -> str:
    """The reference statement for a job."""
    suite = _file("validate_loads")
    composed = _composed(name, suite, _file("row_rule_flags"))
    if composed is not None:
        return composed
    if name in RULE_JOB_TEST_NAMES:
        return f"SELECT {RULE_COLUMNS} FROM ({suite}) AS v WHERE TestName = '{RULE_JOB_TEST_NAMES[name]}'"
    if name == "rule_tenant_duplicates":
        return f"SELECT {RULE_COLUMNS} FROM ({suite}) AS v WHERE TestCategory = 'client_specific_check'"
    if name == "error_rate_gate":
        return (
            "SELECT HealthPlan, ProcessID, TestName, "
            "CAST(ErrorCount AS DOUBLE) * 100.0 / CAST(TotalCount AS DOUBLE) AS error_percentage "
            f"FROM ({suite}) AS v WHERE GateFailed"
        )
    if name == "validate_single_load":
        return (
            "SELECT v.TestCategory, v.HealthPlan, v.ProcessID, v.TestName, v.TotalCount, v.ErrorCount, "
            "v.ThresholdPercentage, v.ErrorPercentage, v.ResultStatus, v.GateFailed "
            f"FROM ({suite}) AS v JOIN (SELECT HealthPlan, ProcessID FROM batch_queue WHERE IsActive = 1 "
            "ORDER BY ID LIMIT 1) AS q ON q.HealthPlan = v.HealthPlan AND q.ProcessID = v.ProcessID"
        )
    return _file(name)
