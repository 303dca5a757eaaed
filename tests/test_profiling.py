"""Profiles kept up to date from added lines equal profiles of all lines; text of times is UTC everywhere."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimcheck.functions.text import utc_date, utc_text
from claimcheck.operators.profile import profile_columns
from claimcheck.plans import profiling
from claimcheck.session import fresh_folder
from claimcheck.sinks import store as store_module
from claimcheck.sinks.store import LogStore
from claimcheck.sources import schemas


def _rows(df):
    return sorted(map(str, df.collect()))


def test_profiles_of_added_lines_equal_full_ones(spark, claims, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD", 2)
    empty = [spark.createDataFrame([], s) for s in (schemas.SUMMARY_LOG, schemas.FAILURE_DETAIL, schemas.RUN_LOG, schemas.BATCH_QUEUE)]
    store, columns = LogStore.create(spark, fresh_folder(spark, "test_store"), *empty), claims.columns
    for part in range(3):
        profiling.profile_added_lines(claims.where(F.col("NCH_RecordID") % 3 == part), store, columns)
    found = store.summary_log().select(profile_columns(claims, columns).columns)
    assert _rows(found) == _rows(profile_columns(claims, columns))


def test_profile_reads_the_lines_once(spark, claims, tmp_path):
    claims.write.parquet(str(tmp_path / "lines"))
    plan = profile_columns(spark.read.parquet(str(tmp_path / "lines")), ["MemberID", "NCH_RecordID"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_text_of_times_is_utc_around_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    start = dt.datetime(2024, 10, 27, 0, 0, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(minutes=30 * k, microseconds=250_000 * (k % 3)) for k in range(8)] + [dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)]
    micros = [round(t.timestamp() * 1_000_000) for t in times]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        t = F.timestamp_micros("m")
        found = spark.createDataFrame([(m,) for m in micros], "m long").select("m", utc_text(t), utc_date(t)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = lambda when: when.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".") if when.microsecond else when.strftime("%Y-%m-%d %H:%M:%S")
    assert {tuple(r) for r in found} == {(m, text(when), when.date()) for m, when in zip(micros, times, strict=True)}
