"""Training, scoring and versioning of the fraud forest."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwatch import columns as C
from riskwatch.functions.time import as_date
from riskwatch.operators import model as mdl
from riskwatch.operators import runs as rn
from riskwatch.operators.explanations import explain
from riskwatch.operators.split import delayed_split, in_train_period
from riskwatch.operators.transactions import unique_where
from riskwatch.plans.runs import feedback_rows, write_metric_record
from riskwatch.plans.split import DEFAULT_START, split_history
from riskwatch.plans.transactions import transaction_features
from riskwatch.session import read_back, run_dir
from riskwatch.sources import registry as reg
from riskwatch.sources.transactions import read_transactions

DEFAULT_SEED = 42


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    return int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def split_with_features(spark: SparkSession, tables_dir: str, work: str, start=DEFAULT_START,
                        delta_train: int = 7, delta_delay: int = 7, delta_test: int = 7):
    """(split rows, feature table), both written once under ``work``.

    Training and test frames are both cut from the written split, so the
    deduplication and blocklist run once and a lost executor recomputes from
    the table rather than from the raw files. Features are computed for the
    split's transactions only, from the history their windows reach.
    """
    rows = split_history(spark, tables_dir, start, delta_train, delta_delay, delta_test)
    split = delayed_split(rows, start, delta_train, delta_delay, delta_test)
    split.write.mode("overwrite").parquet(f"{work}/split")
    split = read_back(spark, f"{work}/split", split)
    features = transaction_features(spark, tables_dir, out_path=f"{work}/features", targets=split)
    return split, features


def fit_forest(spark: SparkSession, train: DataFrame, seed: int = DEFAULT_SEED, num_trees: int = 20,
               max_depth: int = 5, max_bins: int = 32, partitions: int | None = None) -> PipelineModel:
    """Fit the forest pipeline on labelled rows with features.

    The forest reads its input several times (split candidates, label
    metadata, the bagged points), so an input not already cached is cached
    for the fit and released after it; the cache keeps the partitioning the
    trees depend on.
    """
    owned = not train.is_cached
    if owned:
        train = train.persist()
    try:
        return mdl.forest_pipeline(seed, num_trees, max_depth, max_bins).fit(train)
    finally:
        if owned:
            train.unpersist()


FACTS_SCHEMA = T.StructType([
    T.StructField("num_trees", T.IntegerType()),
    T.StructField("num_features", T.IntegerType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("max_depth_reached", T.IntegerType()),
    T.StructField("total_nodes", T.LongType()),
])


def train_forest(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                 models_root: str | None = None, partitions: int | None = None) -> DataFrame:
    """Fit the forest on the default training week, save it and describe it."""
    work = run_dir(spark, "train_forest")
    root = models_root or f"{work}/models"
    split, features = split_with_features(spark, tables_dir, work)
    train = mdl.training_frame(split.where(F.col("split") == "train"), features,
                               _partitions(spark, partitions)).cache()
    model = fit_forest(spark, train, seed)
    known = reg.read_versions(spark, tables_dir)
    reg.save_version(spark, model, root, reg.next_version_id(reg.all_versions(spark, known, root)), seed)
    facts = dict(mdl.model_facts(model), train_rows=train.count())
    train.unpersist()
    return spark.createDataFrame([facts], FACTS_SCHEMA)


def _trained(spark: SparkSession, tables_dir: str, seed: int, partitions: int | None, work: str):
    split, features = split_with_features(spark, tables_dir, work)
    n = _partitions(spark, partitions)
    train = mdl.training_frame(split.where(F.col("split") == "train"), features, n)
    model = fit_forest(spark, train, seed)
    test = mdl.scoring_frame(split.where(F.col("split") == "test"), features)
    return model, train, test


def score_batch(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                partitions: int | None = None) -> DataFrame:
    """Score the default test week with a forest trained on the training week."""
    work = run_dir(spark, "score_batch")
    model, _, test = _trained(spark, tables_dir, seed, partitions, work)
    scored = mdl.score(model, test, keep=[C.TRANSACTION_ID, C.TX_FRAUD])
    scored.write.mode("overwrite").parquet(f"{work}/scored")
    return spark.read.parquet(f"{work}/scored")


def explain_scores(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                   partitions: int | None = None) -> DataFrame:
    """The default test week with what each feature did to each transaction's fraud probability."""
    work = run_dir(spark, "explain_scores")
    model, _, test = _trained(spark, tables_dir, seed, partitions, work)
    explain(model, test).write.parquet(f"{work}/explained")
    return spark.read.parquet(f"{work}/explained")


def model_roundtrip(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                    models_root: str | None = None, partitions: int | None = None) -> DataFrame:
    """Save a trained forest as a new version, load it back and score with both."""
    work = run_dir(spark, "model_roundtrip")
    root = models_root or f"{work}/models"
    model, _, test = _trained(spark, tables_dir, seed, partitions, work)
    known = reg.read_versions(spark, tables_dir)
    version = reg.save_version(spark, model, root, reg.next_version_id(reg.all_versions(spark, known, root)), seed)
    loaded = reg.load_version(root, version["model_path"])
    before = mdl.score(model, test, keep=[C.TRANSACTION_ID]).select(
        C.TRANSACTION_ID, F.col("prediction").alias("prediction_before"),
        F.col("fraud_probability").alias("_p_before"))
    after = mdl.score(loaded, test, keep=[C.TRANSACTION_ID]).select(
        C.TRANSACTION_ID, F.col("prediction").alias("prediction_after"),
        F.col("fraud_probability").alias("_p_after"))
    both = before.join(after, C.TRANSACTION_ID, "inner")
    both.write.mode("overwrite").parquet(f"{work}/roundtrip")
    return (spark.read.parquet(f"{work}/roundtrip")
            .select(C.TRANSACTION_ID, "prediction_before", "prediction_after",
                    F.lit(version["version_id"]).cast("long").alias("version_id")))


def score_train_and_test(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                         partitions: int | None = None) -> DataFrame:
    """Training and test rows scored by one forest, to see how far it overfits."""
    work = run_dir(spark, "score_train_and_test")
    split, features = split_with_features(spark, tables_dir, work)
    train = mdl.training_frame(split.where(F.col("split") == "train"), features, _partitions(spark, partitions))
    scored = mdl.score(fit_forest(spark, train, seed), mdl.scoring_frame(split, features, ["split"]),
                       keep=[C.TRANSACTION_ID, "split", C.TX_FRAUD])
    scored.write.parquet(f"{work}/scored")
    return spark.read.parquet(f"{work}/scored")


SUMMARY_SCHEMA = T.StructType([
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("balanced_accuracy", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("fit_seconds", T.DoubleType()),
    T.StructField("score_seconds", T.DoubleType()),
])


def train_fraud_model(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                      out_dir: str | None = None, replay_limit: int = 5000,
                      partitions: int | None = None) -> DataFrame:
    """Train on the training week, score the test week, and save the results.

    Leaves behind, under ``out_dir``: the model as a new version directory
    (``models/``), the metric record (``metrics/record``, accuracy and error
    as percent strings), the scored test rows (``scored``) and the replay set
    (``replay_set``: every flagged test row, then the first ``replay_limit``
    cleared rows by id), besides the ``split`` and ``features`` tables it
    trained from. Returns the sizes, scores and elapsed times.
    """
    work = out_dir or run_dir(spark, "train_fraud_model")
    split, features = split_with_features(spark, tables_dir, work)
    n = _partitions(spark, partitions)
    train = mdl.training_frame(split.where(F.col("split") == "train"), features, n).cache()
    test = mdl.scoring_frame(split.where(F.col("split") == "test"), features)

    t0 = time.perf_counter()
    model = fit_forest(spark, train, seed)
    fit_seconds = time.perf_counter() - t0
    known = reg.read_versions(spark, tables_dir)
    root = f"{work}/models"
    reg.save_version(spark, model, root, reg.next_version_id(reg.all_versions(spark, known, root)), seed)

    t0 = time.perf_counter()
    scored = mdl.score(model, test, keep=[C.TRANSACTION_ID, C.TX_FRAUD, *C.FEATURES])
    scored.write.mode("overwrite").parquet(f"{work}/scored")
    score_seconds = time.perf_counter() - t0

    scored = spark.read.parquet(f"{work}/scored")
    metrics = rn.confusion(scored, pred_col="prediction")
    metrics.write.mode("overwrite").parquet(f"{work}/metrics/scores")
    metrics = spark.read.parquet(f"{work}/metrics/scores")
    write_metric_record(metrics, f"{work}/metrics/record")

    preds = scored.select(C.TRANSACTION_ID, F.col("prediction").alias("pred"))
    replay = rn.replay_set(preds, replay_limit).join(scored, C.TRANSACTION_ID, "inner")
    replay.write.mode("overwrite").parquet(f"{work}/replay_set")

    m = metrics.first()
    row = {"train_rows": train.count(), "test_rows": scored.count(),
           "balanced_accuracy": m["balanced_accuracy"], "accuracy": m["accuracy"],
           "fit_seconds": float(fit_seconds), "score_seconds": float(score_seconds)}
    train.unpersist()
    return spark.createDataFrame([row], SUMMARY_SCHEMA)


RETRAIN_SCHEMA = T.StructType([
    T.StructField("version_id", T.LongType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("history_rows", T.LongType()),
    T.StructField("feedback_rows", T.LongType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("fit_seconds", T.DoubleType()),
])


def retrain_with_feedback(spark: SparkSession, tables_dir: str, as_of: dt.date | str = "2025-04-25",
                          history_days: int = 7, seed: int = DEFAULT_SEED, delay_days: int = 7,
                          models_root: str | None = None, partitions: int | None = None) -> DataFrame:
    """Retrain on recent history plus the feedback rows promoted on ``as_of``.

    History is the latest ``history_days`` days of transactions whose labels
    are known on ``as_of``, ``delay_days`` after the transaction;
    feedback rows (archived results of ``as_of``) are joined to the feature
    table by transaction id and labelled with their recorded TX_FRAUD. A
    transaction in both keeps one row. The model is saved as a new version
    dated at the end of ``as_of`` and registered for the scorer.
    """
    work = run_dir(spark, "retrain")
    root = models_root or f"{work}/models"
    day = as_date(as_of)
    start = (dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
             - dt.timedelta(days=delay_days + history_days))
    history = unique_where(read_transactions(spark, tables_dir), in_train_period(start, history_days),
                           [C.TX_DATETIME, C.TX_FRAUD]).drop(C.TX_DATETIME)
    feedback = (feedback_rows(spark, tables_dir, day)
                .select(C.TRANSACTION_ID, F.col(C.TX_FRAUD).cast("int").alias(C.TX_FRAUD))
                .dropDuplicates([C.TRANSACTION_ID]))
    rows = history.join(feedback.select(C.TRANSACTION_ID), C.TRANSACTION_ID, "left_anti").unionByName(feedback)
    features = transaction_features(spark, tables_dir, out_path=f"{work}/features", targets=rows)
    train = mdl.training_frame(rows, features, _partitions(spark, partitions)).cache()
    t0 = time.perf_counter()
    model = fit_forest(spark, train, seed)
    fit_seconds = time.perf_counter() - t0
    known = reg.read_versions(spark, tables_dir)
    saved_at = dt.datetime(day.year, day.month, day.day, 23, 59, 59, tzinfo=dt.timezone.utc)
    version = reg.save_version(spark, model, root, reg.next_version_id(reg.all_versions(spark, known, root)),
                               seed, saved_at=saved_at)
    row = {"version_id": version["version_id"], "model_path": version["model_path"],
           "saved_at": saved_at, "history_rows": history.count(), "feedback_rows": feedback.count(),
           "train_rows": train.count(), "fit_seconds": float(fit_seconds)}
    train.unpersist()
    return spark.createDataFrame([row], RETRAIN_SCHEMA)
