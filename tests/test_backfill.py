"""A late file adds its own date's features and leaves the files of other dates alone."""

import os

from riskwatch.plans.backfill import terminal_risk_backfill


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names
            if name.endswith(".parquet")}


def test_only_the_late_date_is_written_and_reruns_change_nothing(spark, data_root, scratch):
    tables, path = os.path.join(data_root, "sf0.001"), f"{scratch}/risk"
    terminal_risk_backfill(spark, tables, "2025-04-15", path)  # makes the table without this file, then adds it
    before, rows = _files(path), spark.read.parquet(path).collect()
    again = terminal_risk_backfill(spark, tables, "2025-04-15", path)
    assert sorted(map(str, again.select(spark.read.parquet(path).columns).collect())) == sorted(map(str, rows))
    kept = {name: at for name, at in _files(path).items() if "file_date=2025-04-15" not in name}
    assert kept == {name: at for name, at in before.items() if "file_date=2025-04-15" not in name} and kept


def test_a_date_without_a_file_adds_nothing(spark, data_root, scratch):
    tables, path = os.path.join(data_root, "sf0.001"), f"{scratch}/risk"
    found = terminal_risk_backfill(spark, tables, "2026-01-01", path)
    assert found.where("file_date >= '2026-01-01'").count() == 0 < found.count()
