"""Window features do not depend on how the rows are cut into tasks.

Rows are dealt out in ranges of equal size, which may cut a hot card or
terminal anywhere; any number of ranges must give the same features.
"""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from riskwatch.operators import features as feat
from riskwatch.operators import windows

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("TRANSACTION_ID long, TX_DATETIME timestamp, CUSTOMER_ID long, TERMINAL_ID long, "
          "TX_AMOUNT double, TX_FRAUD int")

row = st.tuples(st.integers(0, 3),                                  # customer (few: repeats and hot keys)
                st.sampled_from([None, -1, 1, 2]),                  # terminal
                st.integers(0, 60 * 24 * 50).map(lambda m: m - m % 30),  # minute, often tied
                st.integers(0, 50_000).map(lambda c: c / 100),      # amount, two decimals
                st.integers(0, 1))                                  # fraud


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=st.lists(row, min_size=1, max_size=60),
       ranges=st.sampled_from([2, 3, 7, 40]))
def test_any_cut_gives_the_same_features(spark, history, ranges):
    rows = [(i, T0 + dt.timedelta(minutes=m), c, t, a, f) for i, (c, t, m, a, f) in enumerate(history)]
    df = spark.createDataFrame(rows, SCHEMA)
    whole = {r.TRANSACTION_ID: r for r in feat.window_features(df, ranges=1).collect()}
    other = {r.TRANSACTION_ID: r for r in feat.window_features(df, ranges=ranges).collect()}
    assert whole == other
    assert set(whole) == set(range(len(rows)))


def test_a_hot_terminal_is_dealt_out_evenly(spark, monkeypatch):
    """Nearly all rows are of one terminal, most of them within one minute."""
    rows = [(i, T0 + dt.timedelta(days=i % 40 if i % 4 == 0 else 9, seconds=i % 60), i % 50, 1 if i % 20 else 2, 1.0, i % 2)
            for i in range(6000)]
    sizes = {}
    parquet = DataFrameWriter.parquet

    def write(writer, path, *args, **kwargs):
        parquet(writer, path, *args, **kwargs)
        if "prefix_totals" in path:
            sizes.update({r.part: r["count"] for r in spark.read.parquet(path).groupBy("part").count().collect()})

    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    found = feat.window_features(spark.createDataFrame(rows, SCHEMA), customers=False, ranges=12)
    assert len(sizes) == 12
    assert max(sizes.values()) < 2.5 * sum(sizes.values()) / len(sizes)
    got = {r.TRANSACTION_ID: r for r in found.collect()}
    week = dt.timedelta(days=7)
    for i, at, _, terminal, _, _ in random.Random(1).sample(rows, 60):
        for n in (1, 7, 30):
            frauds = [row[5] for row in rows if row[3] == terminal and at - week - dt.timedelta(days=n) < row[1] <= at - week]
            assert got[i][f"TERMINAL_ID_NB_TX_{n}DAY_WINDOW"] == len(frauds)
            assert got[i][f"TERMINAL_ID_RISK_{n}DAY_WINDOW"] == (sum(frauds) / len(frauds) if frauds else 0)


def test_windows_store_a_row_for_each_card_and_terminal_not_for_each_window(spark, monkeypatch):
    rows = [(i, T0 + dt.timedelta(minutes=i * 7), i % 211, i % 97, 1.0, i % 2) for i in range(4000)]
    stored, parquet = [], DataFrameWriter.parquet

    def write(writer, path, *args, **kwargs):
        parquet(writer, path, *args, **kwargs)
        stored.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    assert feat.window_features(spark.createDataFrame(rows, SCHEMA), ranges=4).count() == len(rows)
    assert sum(stored) < 2.5 * len(rows)


def test_keys_too_large_to_hold_and_long_histories_are_totalled_exactly(spark, monkeypatch):
    """Some keys outgrow what a task holds, and times reach over 200 years."""
    monkeypatch.setattr(windows, "ROWS_AT_ONCE", 1)
    monkeypatch.setattr(windows, "ROWS_OF_A_KEY", 20)
    rows = [(i, i % 7 if i % 3 else 3, i * 10**12, i % 5) for i in range(7000)]
    frame = spark.createDataFrame(rows, "id long, key long, t long, v long").withColumn("until", F.col("t") - 10**13)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = windows.trailing_totals(frame, "id", ["key"], "t", "until", ["v"], [10**14], ranges=2).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {i: sum(rows[j][3] for j in range(max(0, i - 109), max(0, i - 9)) if rows[j][1] == key) for i, key, _, _ in rows}
    assert {row.id: row.v_0 for row in found} == want
