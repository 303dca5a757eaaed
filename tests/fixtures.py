"""Made-up claim lines shared by the tests."""

from __future__ import annotations

import datetime as dt

from claimcheck.sources import schemas


def d(text):
    return None if text is None else dt.date.fromisoformat(text)


N = None
T0 = dt.datetime(2024, 3, 1, 8, 0, 0)

# Made-up claim lines for the tests: seventeen lines in four loads, each line built so
# that exactly the intended rules count it (see the expected counts in the tests).
# Columns follow schemas.CLAIM_LINES; LoadedAt is the last field.
FIXTURE_ROWS = [
    (1, "PlanA", "P1", "C1", "1", "M1", d("2024-01-05"), d("2024-02-01"), "PAID", "GOLD", "10001", "100.00", "100.00", "120.00", "A01.1", "B02.2", N, N, N, "11", N),
    (2, "PlanA", "P1", "C1", "2", "M1", d("2024-01-05"), d("2024-02-01"), "P", "GOLD", " 1000225 ", "-5.00", "50.00", "60.00", "A01.1", "Z99.9", N, N, N, N, "131"),
    (3, "PlanA", "P1", "C1", "10", "M1", d("2024-01-06"), d("2024-02-01"), "PAID", "GOLD", "99999", "0.00", "0.00", "0.00", "Z99.8", "Z99.9", N, N, N, N, N),
    (4, "PlanA", "P1", "C2", "1", "M2", d("2024-01-07"), d("2024-02-02"), "DENIED", "SILVER", "10001", "9.50", "0.00", "30.00", "Z99.8", N, N, N, N, "11", "131"),
    (5, "PlanA", "P1", "C2", "1", "M2", d("2024-01-07"), N, "D", "SILVER", "10001", "0.00", "20.00", "30.00", "B02.2", N, N, N, N, "11", "131"),
    (6, "PlanA", "P1", "C2", "1", "M2", d("2024-01-07"), N, "D", "SILVER", "10001", "0.00", "20.00", "30.00", "B02.2", N, N, N, N, "11", "131"),
    (7, "PlanA", "P1", "C3", "3", N, d("2024-01-08"), d("2024-02-03"), "REVERSED", "GOLD", "10002", "25.00", "25.00", "0.00", N, N, N, N, N, "21", N),
    (8, "PlanA", "P1", "C3", "4", N, d("2024-01-08"), d("2024-02-03"), "R", "GOLD", "10002", "-25.00", "25.00", "40.00", N, N, "A01.1", N, N, "21", N),
    (9, "PlanA", "P1", "C4", "1", "M3", d("2024-01-09"), N, N, N, N, N, N, N, "A01.1", "B02.2", N, N, N, "", N),
    (10, "PlanA", "P1", "C4", "3", "M3", d("2024-01-09"), N, "DENIED", "GOLD", "10001", N, "0.00", "0.00", "A01.1", "B02.2", N, N, N, "11", N),
    (11, "PlanA", "P2", "C1", "3", "M1", d("2024-03-01"), d("2024-04-01"), "PAID", "GOLD", "10001", "10.00", "10.00", "10.00", "A01.1", "B02.2", N, N, N, "11", N),
    (12, "PlanB", "P1", "C9", "1", "M9", d("2024-01-05"), N, "PAID", "GOLD", "10001", "10.00", "10.00", "10.00", "A01.1", "B02.2", N, N, N, "11", N),
    (13, "PlanB", "P1", "C9", "1", "M9", d("2024-01-05"), N, "PAID", "GOLD", "10001", "10.00", "10.00", "10.00", "A01.1", "B02.2", N, N, N, "11", N),
    (14, "PlanB", "P1", "C9", "2", "M9", d("2024-01-05"), N, "PAID", "GOLD", "10001", "10.00", "10.00", "10.00", "A01.1", "B02.2", N, N, N, "11", N),
    (15, "PlanB", "P1", "C9", "2", "M9", d("2024-01-05"), N, "PAID", "GOLD", "10001", "12.00", "12.00", "12.00", "A01.1", "B02.2", N, N, N, "11", N),
    (16, "PlanC", "P1", "C7", "1", "M7", d("2024-01-05"), d("2024-02-01"), "PAID", "GOLD", "10001", "10.00", "10.00", "10.00", "A01.1", "B02.2", N, N, N, "11", N),
    (17, "PlanC", "P1", "C7", "1", "M7", d("2024-01-05"), d("2024-02-01"), "PAID", "GOLD", "10001", "10.00", "10.00", "10.00", "A01.1", "B02.2", N, N, N, "11", N),
]


def fixture_rows(changes=None):
    """The fixture lines with a LoadedAt each; ``changes`` maps a record id to column updates."""
    names = schemas.CLAIM_LINES.fieldNames()
    rows = []
    for i, r in enumerate(FIXTURE_ROWS):
        row = dict(zip(names, (*r, T0 + dt.timedelta(minutes=i))))
        row.update((changes or {}).get(row["NCH_RecordID"], {}))
        rows.append(tuple(row[n] for n in names))
    return rows
