"""Jobs over whole lines use more tasks as their input grows."""

from __future__ import annotations

import pytest

from claimcheck import sizing
from claimcheck.plans import audits, scans
from claimcheck.sources.tables import DataSet


@pytest.mark.parametrize("job", [audits.exact_duplicate_rows, audits.cross_load_repeated_lines])
def test_grouped_lines_get_more_tasks_when_there_are_more(spark, data_dir, monkeypatch, job):
    folder = f"{data_dir}/sf0.001"
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    assert job(spark, folder).rdd.getNumPartitions() == -(-DataSet(spark, folder).claims.count() // 50)


def test_a_large_load_is_written_by_more_tasks(spark, data_dir, monkeypatch, tmp_path):
    lines = DataSet(spark, f"{data_dir}/sf0.001").claims
    load = lines.groupBy("HealthPlan", "ProcessID").count().orderBy("count", ascending=False).drop("count").limit(1)
    lines = lines.join(load, ["HealthPlan", "ProcessID"], "left_semi")
    monkeypatch.setattr(sizing, "TASK_ROWS", 5)
    scans.write_partitioned_by_load(lines, str(tmp_path / "by-load"))
    files = list((tmp_path / "by-load").rglob("*.parquet"))
    assert len(files) > max(spark.sparkContext.defaultParallelism, lines.count() // 10)
