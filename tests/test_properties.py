"""Generated claims checked against plain-Python brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimcheck.operators.gaps import gap_counts, gap_rows

LINE_TEXTS = st.one_of(
    st.none(),
    st.just(""),
    st.integers(min_value=0, max_value=12).map(str),
    st.integers(min_value=0, max_value=12).map(lambda n: f" {n}"),
    st.integers(min_value=0, max_value=12).map(lambda n: f"0{n}"),
)
ROWS = st.lists(
    st.tuples(st.sampled_from(["T1", "T2"]), st.sampled_from(["P1", "P2"]), st.sampled_from(["C1", "C2", None]), LINE_TEXTS),
    min_size=0,
    max_size=40,
)


def brute_force_holes(rows):
    """Holes per load and claim: sorted numbers, neighbours more than one apart."""
    numbers: dict[tuple, list[int]] = {}
    for hp, pid, claim, text in rows:
        if text is None:
            continue
        n = 0 if text.strip(" ") == "" else int(text.strip(" "))
        numbers.setdefault((hp, pid, claim), []).append(n)
    holes = []
    for (hp, pid, claim), ns in numbers.items():
        ns.sort()
        holes += [(hp, pid, claim, a, b - a - 1) for a, b in zip(ns, ns[1:]) if b - a > 1]
    return holes


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_gap_counts_and_rows_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "HealthPlan string, ProcessID string, ClaimNumber string, ClaimLine string")
    expected = brute_force_holes(rows)
    per_load: dict[tuple, int] = {}
    for hp, pid, *_ in expected:
        per_load[(hp, pid)] = per_load.get((hp, pid), 0) + 1
    counts = {(r.HealthPlan, r.ProcessID): r.Holes for r in gap_counts(df).collect()}
    assert {k: v for k, v in counts.items() if v} == per_load
    listed = sorted(
        ((r.HealthPlan, r.ProcessID, r.ClaimNumber, r.LineBefore, r.MissingLines) for r in gap_rows(df).collect()),
        key=str,
    )
    assert listed == sorted(expected, key=str)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    cases=st.lists(
        st.tuples(
            st.integers(min_value=0, max_value=10**9),
            st.integers(min_value=0, max_value=100_000),
            st.decimals(min_value=0, max_value=100, places=4, allow_nan=False, allow_infinity=False),
        ).map(lambda c: (c[0] * c[1] // 1000, c[0], c[2])),
        min_size=1,
        max_size=60,
    )
)
def test_verdicts_match_decimal_arithmetic(spark, cases):
    """Errors up to 100 times the total (SQL rules may return more rows than the load has)."""
    from decimal import ROUND_HALF_UP, Decimal

    from pyspark.sql import functions as F

    from claimcheck.functions.verdicts import gate_failed, result_status, rounded_percentage

    df = spark.createDataFrame(cases, "e long, t long, th decimal(9,4)")
    p = rounded_percentage(F.col("e"), F.col("t"))
    got = df.select(
        "e",
        "t",
        "th",
        p.alias("p"),
        result_status(p, F.col("th")).alias("s"),
        gate_failed(F.col("e"), F.col("t"), F.col("th")).alias("g"),
    ).collect()
    for r in got:
        if r.t == 0:
            pct, gate = Decimal("0.00"), False
        else:
            pct = (Decimal(r.e) * 100 / Decimal(r.t)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            gate = Decimal(r.e) * 100 > r.th * r.t
        assert r.p == pct and r.g == gate and r.s == ("FAIL" if pct > r.th else "PASS")


CODES = st.lists(st.one_of(st.none(), st.sampled_from(["A1", "B2", "C3", "a1", "A1 "])), max_size=5)
VALUES = st.lists(st.one_of(st.none(), st.sampled_from(["A.1", "B2", "C.3", "D4", "", "a.1"])), min_size=1, max_size=20)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(codes=CODES, primary=VALUES, secondary=VALUES)
def test_lookup_flag_matches_not_in(spark, codes, primary, secondary):
    import datetime as dt

    from claimcheck.operators import suite as suite_ops
    from claimcheck.plans import claims_suite as cs
    from claimcheck.sources import schemas

    n = min(len(primary), len(secondary))
    lines = spark.createDataFrame(
        [("T", "P", primary[i], secondary[i]) for i in range(n)],
        "HealthPlan string, ProcessID string, PrimaryDiagCode string, SecondaryDiagCode string",
    )
    table = spark.createDataFrame([(c, c, "made up", dt.date(2020, 1, 1), None) for c in codes], schemas.DIAGNOSIS_CODES)
    service = spark.createDataFrame([], schemas.SERVICE_CODES)
    rule = cs.lookup_rules(table, service)[0]
    ours = suite_ops.evaluate(lines, suite_ops.Suite(row_rules=(rule,))).first().ErrorCount
    lines.createOrReplaceTempView("p_lines")
    table.createOrReplaceTempView("p_codes")
    expected = spark.sql(
        """SELECT COUNT_IF(replace(PrimaryDiagCode, '.', '') NOT IN (SELECT DiagnosisCode_NoDec FROM p_codes)
                 AND replace(SecondaryDiagCode, '.', '') NOT IN (SELECT DiagnosisCode_NoDec FROM p_codes)) AS n
           FROM p_lines"""
    ).first().n
    assert ours == expected


def test_gaps_in_far_apart_negative_and_border_numbers(spark):
    numbers = [-(2**31), -65, -64, -63, -1, 0, 1, 62, 63, 64, 65, 127, 128, 130, 191, 193, 2**31 - 2, 2**31 - 1]
    groups = {f"C{k}": numbers[k:] if k % 2 else numbers[:k] for k in range(1, len(numbers))} | {"all": [*range(-200, 700), 702]}
    rows = [("PlanA", "P1", c, f" {n} ") for c, ns in groups.items() for n in (*ns, ns[0])]
    df = spark.createDataFrame(rows, "HealthPlan string, ProcessID string, ClaimNumber string, ClaimLine string")
    holes = sum(b - a > 1 for ns in groups.values() for a, b in zip(ns, ns[1:], strict=False))
    assert gap_counts(df).first().Holes == holes
