"""Thresholds, compromised terminals and load-test backlogs on small made-up cases."""

import datetime as dt
import random

import pytest
from riskwatch.operators.thresholds import threshold_curve
from riskwatch.operators.totals import running_totals
from riskwatch.plans.investigation import common_compromise_points
from riskwatch.sources.transactions import TRANSACTION_SCHEMA

SCORED = "run_name string, fraud_probability double, TX_FRAUD int, TX_AMOUNT double"
DAY = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_of_a_hot_group_cross_ranges(spark, descending):
    rows = [("hot", i, i % 7) for i in range(900)] + [(f"g{i}", 0, i) for i in range(40)]
    random.Random(3).shuffle(rows)
    found = running_totals(spark.createDataFrame(rows, "g string, p int, v long"), "g", "p", ["v"], descending, ranges=6)
    want = {(g, p): sum(v for h, q, v in rows if h == g and (q >= p if descending else q <= p)) for g, p, _ in rows}
    assert {(row.g, row.p): row.v for row in found.collect()} == want


def test_each_threshold_counts_what_it_flags(spark):
    rows = [("a", 0.9, 1, 5.0), ("a", 0.9, 0, 1.0), ("a", 0.2, 0, 1.0), ("only fraud", 0.5, 1, 2.0)]
    found = threshold_curve(spark.createDataFrame(rows, SCORED)).orderBy("run_name", "threshold").collect()
    assert [tuple(row) for row in found] == [
        ("a", 0.2, 3, 1, 0, 5.0, 0.5, False), ("a", 0.9, 2, 1, 0, 5.0, 0.75, True),
        ("only fraud", 0.5, 1, 1, 0, 2.0, None, False)]


def test_equally_good_thresholds_leave_the_higher_as_best(spark):
    rows = [("a", 0.9, 1, 1.0), ("a", 0.8, 0, 1.0), ("a", 0.7, 1, 1.0), ("a", 0.6, 0, 1.0)]
    found = threshold_curve(spark.createDataFrame(rows, SCORED)).where("best").collect()
    assert [row.threshold for row in found] == [0.9]
    assert threshold_curve(spark.createDataFrame([], SCORED)).count() == 0


def test_only_terminals_used_before_the_first_fraud_are_suspect(spark, scratch):
    def paid(number, day, customer, terminal, fraud=0):
        return (number, DAY + dt.timedelta(days=day), customer, terminal, 1.0, 0, 0, fraud, 0, DAY.date())

    rows = [paid(1, 0, 1, 1), paid(2, 0, 2, 1), paid(3, 1, 1, 2, fraud=1), paid(4, 2, 1, 3), paid(5, -40, 1, 4), paid(6, 0, 1, -1)]
    spark.createDataFrame(rows, TRANSACTION_SCHEMA).write.parquet(f"{scratch}/card_transactions.parquet")
    found = common_compromise_points(spark, scratch).drop("first_exposed", "last_exposed").collect()
    assert [tuple(row) for row in found] == [(1, 2, 1, 0.5, 1.0)]
