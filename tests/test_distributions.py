"""Distances and quartiles of distributions equal those worked out value by value."""

import os
import random

from riskwatch import columns as C
from riskwatch.operators.distributions import compare_distributions
from riskwatch.plans import monitoring, split, transactions
from riskwatch.plans.messages import requests_of
from riskwatch.sources.feedback import read_scored_feedback


def _share(values, v):
    return sum(x <= v for x in values) / len(values)


def _expected(sample, baseline):
    def quartiles(values):
        return [min(v for v in values if 4 * sum(x <= v for x in values) >= quarter * len(values)) for quarter in (1, 2, 3)]

    distance = max(abs(_share(sample, v) - _share(baseline, v)) for v in {*sample, *baseline})
    return len(sample), len(baseline), quartiles(sample), quartiles(baseline), distance


def _same(row, want):
    assert (row.sample_rows, row.baseline_rows, row.sample_quartiles, row.baseline_quartiles) == want[:4]
    assert abs(row.distance - want[4]) < 1e-12


def test_distances_and_quartiles_match_brute_force_with_a_frequent_value(spark):
    rnd = random.Random(3)

    def rows(n, shift):
        return [(rnd.choice("ab"), 0.0 if rnd.random() < 0.4 else float(rnd.randrange(60) + shift), rnd.choice([0, 1, None])) for _ in range(n)]

    sample, baseline = rows(400, 7), rows(300, 0)
    schema = "day string, amount double, flag int"
    found = compare_distributions(spark.createDataFrame([*sample, (None, 1.0, 1)], schema), spark.createDataFrame(baseline, schema),
                                  "day", ["amount", "flag"], ranges=9).collect()
    assert len(found) == 4
    for row in found:
        at = 1 if row.feature == "amount" else 2
        _same(row, _expected([float(x[at]) for x in sample if x[0] == row.day and x[at] is not None],
                             [float(x[at]) for x in baseline if x[at] is not None]))


def test_equal_disjoint_and_absent_baselines(spark):
    def distance(sample, baseline):
        row = compare_distributions(spark.createDataFrame([("d", float(v)) for v in sample], "day string, v double"),
                                    spark.createDataFrame([(float(v),) for v in baseline], "v double"), "day", ["v"]).first()
        return row.distance, row.baseline_rows, row.baseline_quartiles

    assert distance([1, 2], [2, 3]) == (0.5, 2, [2.0, 2.0, 3.0])
    assert distance([4, 4, 5], [4, 4, 5])[0] == 0
    assert distance([1, 2], [7])[0] == 1 == distance([7], [1, 2])[0]
    assert distance([1], []) == (None, 0, None)


def test_drift_report_compares_each_days_first_scorings_with_the_training_week(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    train = split.filter_train_period(spark, tables)
    features = [row.asDict() for row in transactions.compute_features(spark, tables, targets=train).collect()]
    first = {}
    for row in sorted(read_scored_feedback(spark, tables).collect(), key=lambda row: row.scoring_id):
        first.setdefault(row.TRANSACTION_ID, row)
    report = monitoring.feature_drift_report(spark, tables).collect()
    assert len(report) == 15 * len({row.scored_at.date() for row in first.values()})
    for row in report:
        own = [0.0 if x[row.feature] == -1 else float(x[row.feature]) for x in first.values() if x.scored_at.date() == row.day]
        want = _expected(own, [float(x[row.feature]) for x in features])
        assert (row.scored_rows, row.train_rows, row.scored_quartiles, row.train_quartiles) == want[:4]
        assert abs(row.distance - want[4]) < 1e-12


def test_skew_audit_counts_each_request_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    computed = {row.TRANSACTION_ID: row for row in transactions.compute_features(spark, tables).collect()}
    first = {}
    for row in sorted(requests_of(spark, tables).collect(), key=lambda row: row.offset):
        first.setdefault(row.request_id, row)
    audit = monitoring.feature_skew_audit(spark, tables).collect()
    assert [row.feature for row in audit] == C.FEATURES
    for row in audit:
        off = [(0 if x[row.feature] == -1 else x[row.feature]) - computed[x.TRANSACTION_ID][row.feature]
               for x in first.values() if x.TRANSACTION_ID in computed]
        assert (row.compared, row.differing) == (len(off), sum(abs(x) > 1e-5 for x in off))
        assert abs(row.mean_difference - sum(off) / len(off)) < 1e-6 * max(1, *map(abs, off))
        assert row.max_difference == max(map(abs, off))
