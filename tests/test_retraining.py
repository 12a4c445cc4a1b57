"""Backtests use the same splits as single runs; retraining never lets a worse model through."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.operators.split import delayed_split, rolling_splits
from riskwatch.operators.transactions import unique_transactions
from riskwatch.plans.split import SPLIT_COLUMNS
from riskwatch.sources import registry as reg
from riskwatch.sources.transactions import read_transactions


@pytest.mark.parametrize("scale, step, lengths", [("sf0.001", 7, (7, 7, 7)), ("odd", 7, (7, 7, 7)), ("sf0.001", 3, (7, 2, 4)), ("sf0.001", 10, (4, 7, 7))])
def test_rolling_splits_are_the_single_splits(spark, data_root, scale, step, lengths):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    rows = unique_transactions(read_transactions(spark, tables), SPLIT_COLUMNS).cache()
    first, starts = dt.date(2025, 3, 4), 5
    rolled = rolling_splits(rows, first, starts, step, *lengths).cache()
    assert rolled.select("start_date").distinct().count() == starts
    for i in range(starts):
        start = first + dt.timedelta(days=step * i)
        own, want = rolled.where(F.col("start_date") == F.lit(start)).drop("start_date"), delayed_split(rows, start, *lengths)
        assert own.exceptAll(want).count() == 0 == want.exceptAll(own).count()


def _tables(spark, folder, days):
    """Made-up feedback: each day's frauds are amounts over 100, or those under it where labels are turned round."""
    rows, features = [], dict.fromkeys(C.FEATURES, 1.0)
    for number, (count, turned) in enumerate(days):
        for i in range(count):
            amount = 10.0 if i % 2 else 200.0
            rows.append({**features, C.TX_AMOUNT: amount, C.TRANSACTION_ID: len(rows), "scoring_id": len(rows),
                         C.TX_FRAUD: int((amount > 100) != turned), "confirmed_on": dt.date(2025, 4, 1 + number)})
    schema = ", ".join([f"{name} double" for name in C.FEATURES] + ["TRANSACTION_ID long, scoring_id long, TX_FRAUD int, confirmed_on date"])
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/scored_feedback.parquet")
    spark.createDataFrame([], reg.REGISTRY_SCHEMA).write.parquet(f"{folder}/model_versions.parquet")
