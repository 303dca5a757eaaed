"""Batch data-quality checks for staged claim lines, built on Spark DataFrames.

A *load* (or batch) is the set of claim lines that share a tenant (``HealthPlan``)
and a load number (``ProcessID``). The library evaluates declarative rules over
every load in a few shared passes, profiles columns, extracts offending lines,
works through a queue of pending loads and keeps re-runnable summary, failure and
run logs.

Sub-packages:

* ``functions`` - column expressions (amount parsing, line numbers, verdicts).
* ``sources``   - declared schemas and readers for the claim, code, queue and log tables.
* ``operators`` - rule kinds and the DataFrame operators that evaluate them.
* ``plans``     - the shipped claims suite and the jobs that run it over a table folder.
* ``sinks``     - the log store: idempotent replacement of summary and detail rows.
* ``streaming`` - Structured Streaming versions of the checks for arriving lines.
"""

LOAD_KEYS = ("HealthPlan", "ProcessID")
