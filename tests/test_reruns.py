"""Loading a range of dates again leaves exactly what the files now hold. All rows are made up for the test."""

import datetime as dt
import itertools

import pytest

from riskwatch import columns as C
from riskwatch.plans.transactions import load_transaction_history
from riskwatch.sources.transactions import TRANSACTION_SCHEMA, read_history


def _tables(spark, folder, deliveries):
    rows = [(i, dt.datetime(2025, 3, day), 1, 2, 3.0, 0, 0, 0, 0, dt.date(2025, 3, day)) for i, day in deliveries]
    spark.createDataFrame(rows, TRANSACTION_SCHEMA).write.parquet(f"{folder}/card_transactions.parquet")
    return folder


def _stored(spark, path):
    return sorted((r[C.TRANSACTION_ID], r[C.FILE_DATE].day) for r in spark.read.parquet(path).collect())


def test_a_date_that_became_empty_is_cleared_and_others_stay(spark, scratch):
    path = f"{scratch}/history"
    before = _tables(spark, f"{scratch}/before", [(1, 1), (2, 2), (3, 3)])
    load_transaction_history(spark, before, "2025-03-01", "2025-03-03", path)
    after = _tables(spark, f"{scratch}/after", [(5, 1)])
    got = load_transaction_history(spark, after, "2025-03-01", "2025-03-02", path)
    assert [(r[C.TRANSACTION_ID], r[C.FILE_DATE].day) for r in got.collect()] == [(5, 1)]
    assert _stored(spark, path) == [(3, 3), (5, 1)]


def _read(spark, path, first=1, last=3):
    rows = read_history(spark, path, dt.date(2025, 3, first), dt.date(2025, 3, last)).collect()
    return sorted((r[C.TRANSACTION_ID], r[C.FILE_DATE].day) for r in rows)


@pytest.mark.parametrize("days", list(itertools.permutations([1, 2, 3])))
def test_days_loaded_in_any_order_give_the_same_history(spark, scratch, days):
    path = f"{scratch}/history"
    tables = _tables(spark, f"{scratch}/tables", [(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (3, 3)])
    found = {day: load_transaction_history(spark, tables, f"2025-03-0{day}", f"2025-03-0{day}", path).collect() for day in days}
    assert {day: sorted(r[C.TRANSACTION_ID] for r in rows) for day, rows in found.items()} == {1: [1], 2: [1, 2], 3: [2, 3]}
    assert _read(spark, path) == [(1, 1), (2, 2), (3, 3)]


def test_a_transaction_that_leaves_one_of_its_files_stays_in_the_other(spark, scratch):
    path = f"{scratch}/history"
    load_transaction_history(spark, _tables(spark, f"{scratch}/before", [(1, 1), (2, 1), (1, 2)]), "2025-03-01", "2025-03-02", path)
    load_transaction_history(spark, _tables(spark, f"{scratch}/after", [(2, 1), (1, 2)]), "2025-03-01", "2025-03-01", path)
    assert _read(spark, path) == [(1, 2), (2, 1)]


def test_old_rows_go_when_all_new_ones_are_also_in_other_files(spark, scratch):
    path = f"{scratch}/history"
    load_transaction_history(spark, _tables(spark, f"{scratch}/before", [(1, 1), (9, 2)]), "2025-03-01", "2025-03-02", path)
    load_transaction_history(spark, _tables(spark, f"{scratch}/after", [(1, 1), (1, 2)]), "2025-03-02", "2025-03-02", path)
    assert _read(spark, path) == [(1, 1)]
    assert _read(spark, path, 2, 2) == [(1, 2)]
