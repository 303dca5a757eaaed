"""Declared schemas and readers for claim, code, queue and log tables."""

from claimcheck.sources.tables import DataSet, read_claims, read_table, scope_loads

__all__ = ["DataSet", "read_claims", "read_table", "scope_loads"]
