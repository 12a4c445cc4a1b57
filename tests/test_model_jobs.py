"""Checks of the forest and replay jobs, whose results SQL cannot state.

Trees are not fixed, so these test what must hold for any forest: an exact
save-and-load round trip, the scoring rule, the settings the forest reports,
the vector order, and the invariants of replay messages.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.plans import split, training, transactions
from riskwatch.sources import registry as reg


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(data_root, request):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _complete_rows(spark, tables, role):
    rows = split.delayed_train_test_split(spark, tables).where(F.col("split") == role)
    features = transactions.compute_features(spark, tables).dropna(subset=C.FEATURES)
    return rows.join(features, C.TRANSACTION_ID, "left_semi")


def test_model_roundtrip_keeps_every_prediction(spark, tables):
    df = training.model_roundtrip(spark, tables)
    assert df.count() == _complete_rows(spark, tables, "test").count() > 0
    assert df.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0
    assert df.select("TRANSACTION_ID").distinct().count() == df.count()
    newest = reg.read_versions(spark, tables).agg(F.max("version_id")).first()[0] or 0
    assert df.agg(F.min("version_id")).first()[0] > newest


def test_score_batch_follows_the_probability_rule(spark, tables):
    df = training.score_batch(spark, tables)
    assert df.count() == _complete_rows(spark, tables, "test").count()
    assert df.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0
    rule = F.when(F.col("fraud_probability") > 0.5, 1.0).otherwise(0.0)
    assert df.where(F.col("prediction") != rule).count() == 0
    labels = split.delayed_train_test_split(spark, tables).select(C.TRANSACTION_ID, F.col(C.TX_FRAUD).alias("_y"))
    assert df.join(labels, C.TRANSACTION_ID).where(~F.col(C.TX_FRAUD).eqNullSafe(F.col("_y"))).count() == 0


def test_train_forest_reports_its_settings(spark, tables):
    facts = training.train_forest(spark, tables).first()
    assert facts.num_trees == 20 and facts.num_features == 15
    assert 0 <= facts.max_depth_reached <= 5
    assert facts.train_rows == _complete_rows(spark, tables, "train").count()
    assert facts.total_nodes >= facts.num_trees


def test_assembled_vector_is_the_feature_columns_in_order(spark, tables):
    arrays = transactions.assemble_features(spark, tables)
    columns = transactions.compute_features(spark, tables).dropna(subset=C.FEATURES)
    assert arrays.count() == columns.count()
    packed = columns.select(C.TRANSACTION_ID, F.array(*[F.col(f).cast("double") for f in C.FEATURES]).alias("_a"))
    joined = arrays.join(packed, C.TRANSACTION_ID)
    assert joined.count() == arrays.count()
    assert joined.where(F.col("features") != F.col("_a")).count() == 0


def test_features_of_the_split_equal_those_of_the_whole_history(spark, tables):
    rows = split.delayed_train_test_split(spark, tables)
    part = transactions.compute_features(spark, tables, targets=rows)
    whole = transactions.compute_features(spark, tables).join(rows.select(C.TRANSACTION_ID), C.TRANSACTION_ID,
                                                                "left_semi")
    assert part.count() == whole.count() > 0
    assert part.exceptAll(whole).count() == 0
    assert whole.exceptAll(part).count() == 0
