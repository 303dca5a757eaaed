"""Rule kinds.

Row rules decide, line by line, whether a line is an error; all row rules of a
suite are evaluated together in one aggregate over the lines. Set rules look at
groups of lines (sequences, duplicate keys, free-form SQL) and produce an error
count per load. Every rule carries a threshold in percent and a test name; the
verdict arithmetic is shared (see ``claimcheck.functions.verdicts``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str

# What a SQL rule writes for the checked lines of a load.
MODEL_TOKEN = "{{ model }}"


def _col(c: ColumnLike) -> Column:
    """A column name or a Spark SQL expression text as a ``Column``."""
    if isinstance(c, Column):
        return c
    return F.col(c) if c.isidentifier() else F.expr(c)


def _split_names(columns: str | Sequence[str]) -> tuple[str, ...]:
    if isinstance(columns, str):
        names = tuple(c.strip() for c in columns.split(","))
    else:
        names = tuple(columns)
    if not names or any(not n for n in names):
        raise ValueError(f"a rule needs at least one column name, got {columns!r}")
    return names


def _threshold(value: float | int | str | Decimal) -> Decimal:
    return Decimal(str(value))


@dataclass(frozen=True)
class RowRule:
    """A rule whose error is a property of one line."""

    test_name: str
    threshold: Decimal

    category: str = field(init=False, default="")

    def flag(self, lines: DataFrame) -> Column:
        """A non-NULL boolean: true when the line counts as an error."""
        raise NotImplementedError

    def prepare(self, lines: DataFrame, slot: str) -> DataFrame:
        """Add whatever columns the flag needs (lookup matches); most rules need none."""
        return lines

    def unreadable(self) -> Column | None:
        """A boolean that is true on lines whose inputs this rule cannot read, or None
        when the rule reads everything (an unreadable input makes the rule unevaluable
        for that line's load instead of failing the whole evaluation)."""
        return self.__dict__.get("_unreadable")

    def reading(self, unreadable: Column | None) -> RowRule:
        """This rule, noting which lines it cannot read."""
        object.__setattr__(self, "_unreadable", unreadable)
        return self


@dataclass(frozen=True)
class NullCheck(RowRule):
    """Error when **every** listed column is NULL. An empty string is not NULL."""

    columns: tuple[str, ...] = ()
    category: str = field(init=False, default="column_null_check")

    def __init__(self, test_name: str, columns: str | Sequence[str], threshold: float | int | str | Decimal):
        object.__setattr__(self, "test_name", test_name)
        object.__setattr__(self, "threshold", _threshold(threshold))
        object.__setattr__(self, "columns", _split_names(columns))

    def flag(self, lines: DataFrame) -> Column:
        return reduce(and_, [F.col(c).isNull() for c in self.columns])


@dataclass(frozen=True)
class ConditionalCheck(RowRule):
    """Error when ``value IN match_values`` and the check predicate holds.

    ``value`` and ``checked`` are columns or SQL expressions; ``condition`` maps the
    checked column to a predicate (or is a predicate suffix such as ``"< 0"``). A
    NULL operand is never an error. The denominator is the whole load.
    """

    value: ColumnLike = ""
    match_values: tuple = ()
    checked: ColumnLike = ""
    condition: Callable[[Column], Column] | str = ""
    category: str = field(init=False, default="conditional_value_check")

    def __init__(
        self,
        test_name: str,
        value: ColumnLike,
        match_values: Sequence,
        checked: ColumnLike,
        condition: Callable[[Column], Column] | str,
        threshold: float | int | str | Decimal,
    ):
        if len(match_values) == 0:
            raise ValueError(f"{test_name}: match_values must not be empty")
        object.__setattr__(self, "test_name", test_name)
        object.__setattr__(self, "threshold", _threshold(threshold))
        object.__setattr__(self, "value", value)
        object.__setattr__(self, "match_values", tuple(match_values))
        object.__setattr__(self, "checked", checked)
        object.__setattr__(self, "condition", condition)

    def _predicate(self) -> Column:
        checked = _col(self.checked)
        if callable(self.condition):
            return self.condition(checked)
        if isinstance(self.checked, str):
            return F.expr(f"({self.checked}) {self.condition}")
        raise TypeError(f"{self.test_name}: a text condition needs a text checked expression")

    def flag(self, lines: DataFrame) -> Column:
        matched = _col(self.value).isin([F.lit(v) for v in self.match_values])
        return F.coalesce(matched & self._predicate(), F.lit(False))


@dataclass(frozen=True)
class LookupCheck(RowRule):
    """Error when **every** source expression is ``NOT IN`` the lookup's code column.

    ``NOT IN`` keeps SQL's three-valued meaning: a NULL source value is never "not
    found", one NULL code disables the rule, and an empty code list makes every line
    an error. The code column is resolved against the lookup table only.
    """

    sources: tuple[ColumnLike, ...] = ()
    lookup: DataFrame | None = None
    lookup_column: ColumnLike = ""
    loose: bool = False
    category: str = field(init=False, default="reference_table_check")

    def __init__(
        self,
        test_name: str,
        sources: Sequence[ColumnLike],
        lookup: DataFrame,
        lookup_column: ColumnLike,
        threshold: float | int | str | Decimal,
        loose: bool = False,
    ):
        if not sources:
            raise ValueError(f"{test_name}: a lookup needs at least one source expression")
        object.__setattr__(self, "test_name", test_name)
        object.__setattr__(self, "threshold", _threshold(threshold))
        object.__setattr__(self, "sources", tuple(sources))
        object.__setattr__(self, "lookup", lookup)
        object.__setattr__(self, "lookup_column", lookup_column)
        object.__setattr__(self, "loose", loose)

    def prepare(self, lines: DataFrame, slot: str) -> DataFrame:
        from claimcheck.operators.lookup import attach_matches

        return attach_matches(lines, self, slot)

    def code_stats(self):
        """Size and NULL presence of the code set, counted once per rule object."""
        cached = self.__dict__.get("_stats")
        if cached is None:
            from claimcheck.operators.lookup import rule_codes
            from claimcheck.sources.lookups import code_set_stats

            cached = code_set_stats(rule_codes(self))
            object.__setattr__(self, "_stats", cached)
        return cached

    def flag(self, lines: DataFrame) -> Column:
        raise RuntimeError("lookup flags are produced by claimcheck.operators.lookup")


@dataclass(frozen=True)
class GapCheck:
    """Counts holes in each group's sequence numbers: neighbours (after sorting,
    repeats kept) that differ by more than one. Lines 1, 2, 10 are one hole."""

    test_name: str
    threshold: Decimal
    group_column: str = "ClaimNumber"
    sequence_column: str = "ClaimLine"
    category: str = "data_integrity_check"

    lenient: bool = False
    loose: bool = False

    def __init__(
        self,
        test_name: str,
        threshold,
        group_column: str = "ClaimNumber",
        sequence_column: str = "ClaimLine",
        lenient: bool = False,
        loose: bool = False,
    ):
        object.__setattr__(self, "test_name", test_name)
        object.__setattr__(self, "threshold", _threshold(threshold))
        object.__setattr__(self, "group_column", group_column)
        object.__setattr__(self, "sequence_column", sequence_column)
        object.__setattr__(self, "category", "data_integrity_check")
        object.__setattr__(self, "lenient", lenient)
        object.__setattr__(self, "loose", loose)


@dataclass(frozen=True)
class SqlCheck:
    """Counts the rows a user query returns as errors.

    ``sql`` is Spark SQL that reads the checked lines as ``{{ model }}`` and other tables
    as ``{{ name }}``, by their names in ``tables``. It is written for one load and may
    return any columns; every returned row is one error.
    """

    test_name: str
    sql: str
    threshold: Decimal
    category: str = "data_integrity_check"
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __init__(self, test_name: str, sql: str, threshold, tables: dict[str, DataFrame] | None = None):
        if MODEL_TOKEN not in sql:
            raise ValueError(f"{test_name}: the query must read the checked lines through '{MODEL_TOKEN}'")
        object.__setattr__(self, "test_name", test_name)
        object.__setattr__(self, "sql", sql)
        object.__setattr__(self, "tables", tables or {})
        object.__setattr__(self, "threshold", _threshold(threshold))
        object.__setattr__(self, "category", "data_integrity_check")


@dataclass(frozen=True)
class TenantDuplicateRules:
    """Per-tenant duplicate rules held in a table: ``RuleID, HealthPlan, TestName,
    KeyColumns, ThresholdPercentage``.

    A rule applies to the loads whose tenant equals its ``HealthPlan`` exactly. Its
    error count is the number of key groups with two or more lines; its logged name
    is ``TestName + '_' + HealthPlan``. A tenant without a rule logs nothing. With
    ``loose``, text keys are equal when they differ only in case or trailing spaces.
    """

    rules: DataFrame
    category: str = "client_specific_check"
    loose: bool = False

    def __init__(self, rules: DataFrame, loose: bool = False):
        object.__setattr__(self, "rules", rules)
        object.__setattr__(self, "loose", loose)
        object.__setattr__(self, "category", "client_specific_check")

    def _memo(self, name: str, compute):
        if name not in self.__dict__:
            object.__setattr__(self, name, compute())
        return self.__dict__[name]

    def key_column_names(self) -> frozenset[str]:
        """Every column name used in any rule's key (read once; the rule table is configuration)."""
        from claimcheck.operators.duplicates import key_column_names

        return self._memo("_key_names", lambda: key_column_names(self.rules))

    def broadcastable(self) -> bool:
        """Whether the rule table is small enough to broadcast (counted once)."""
        from claimcheck.operators.duplicates import rules_broadcastable

        return self._memo("_small", lambda: rules_broadcastable(self.rules))


@dataclass(frozen=True)
class Suite:
    """A named set of rules evaluated together."""

    row_rules: tuple[RowRule, ...] = ()
    gap_rules: tuple[GapCheck, ...] = ()
    sql_rules: tuple[SqlCheck, ...] = ()
    tenant_rules: TenantDuplicateRules | None = None
    model_name: str = "claims"

    def __post_init__(self):
        names = [r.test_name for r in (*self.row_rules, *self.gap_rules, *self.sql_rules)]
        dupes = sorted({n for n in names if names.count(n) > 1})
        if dupes:
            raise ValueError(f"test names must be unique within a suite: {dupes}")

    @property
    def fixed_rules(self) -> tuple:
        """Rules that give every load exactly one row, in suite order."""
        return (*self.row_rules, *self.gap_rules, *self.sql_rules)

    def only(self, *names: str) -> Suite:
        """The same suite restricted to the named fixed rules (tenant rules dropped)."""
        keep = set(names)
        return Suite(
            row_rules=tuple(r for r in self.row_rules if r.test_name in keep),
            gap_rules=tuple(r for r in self.gap_rules if r.test_name in keep),
            sql_rules=tuple(r for r in self.sql_rules if r.test_name in keep),
            tenant_rules=None,
            model_name=self.model_name,
        )

