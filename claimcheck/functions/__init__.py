"""Column expressions shared by the checks. All are built-in Spark expressions (no UDFs)."""

from claimcheck.functions.amounts import line_number, parse_amount
from claimcheck.functions.text import loose_text, strip_spaces, utc_wall_clock
from claimcheck.functions.verdicts import gate_failed, rounded_percentage, result_status

__all__ = [
    "gate_failed",
    "line_number",
    "loose_text",
    "parse_amount",
    "rounded_percentage",
    "result_status",
    "strip_spaces",
    "utc_wall_clock",
]
