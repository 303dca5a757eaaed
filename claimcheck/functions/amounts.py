"""Reading money and line numbers that arrive as text.

By default both readers are strict: text that is still not a number after the
allowed clean-up raises an error for the row instead of turning into a silent NULL,
whatever the session's ANSI setting. NULL input stays NULL. A lenient reading (NULL
for unreadable text) together with ``*_unreadable`` lets a caller count unreadable
values instead of failing, so one bad value spoils only the rule that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimcheck.functions.text import strip_spaces

AMOUNT_TYPE = "decimal(19,4)"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict_cast(text: Column, original: Column, to_type: str, what: str) -> Column:
    parsed = text.try_cast(to_type)
    return F.when(
        original.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what} from text: '"), original, F.lit("'"))),
    ).otherwise(parsed)


def _amount_text(original: Column) -> Column:
    cleaned = strip_spaces(F.translate(original, "$,", ""))
    return F.when(cleaned == "", F.lit("0")).otherwise(cleaned)


def _line_text(original: Column) -> Column:
    cleaned = strip_spaces(original)
    return F.when(cleaned == "", F.lit("0")).otherwise(cleaned)


def parse_amount(c: Column | str, strict: bool = True) -> Column:
    """Money text as ``decimal(19,4)``.

    Every ``$`` and ``,`` is removed, then leading and trailing spaces; empty text
    reads as 0; the rest is a signed decimal rounded half up to four places.
    ``'$1,234.50'`` is 1234.5000 and ``'0.00005'`` is 0.0001. Unreadable text raises,
    or reads as NULL when ``strict`` is false.
    """
    original = _as_column(c)
    if not strict:
        return _amount_text(original).try_cast(AMOUNT_TYPE)
    return _strict_cast(_amount_text(original), original, AMOUNT_TYPE, "an amount")


def amount_unreadable(c: Column | str) -> Column:
    """True where money text is present but cannot be read as an amount."""
    original = _as_column(c)
    return original.isNotNull() & _amount_text(original).try_cast(AMOUNT_TYPE).isNull()


def line_number(c: Column | str, strict: bool = True) -> Column:
    """A claim line number read from text: spaces trimmed, empty text is 0, NULL stays NULL.
    Unreadable text raises, or reads as NULL when ``strict`` is false."""
    original = _as_column(c)
    if not strict:
        return _line_text(original).try_cast("int")
    return _strict_cast(_line_text(original), original, "int", "a line number")


def line_number_unreadable(c: Column | str) -> Column:
    """True where a line number is present but cannot be read as an integer."""
    original = _as_column(c)
    return original.isNotNull() & _line_text(original).try_cast("int").isNull()
