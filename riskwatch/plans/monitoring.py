"""Jobs that watch whether the scorer still sees what its model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.functions.missing import replace_missing
from riskwatch.functions.time import utc_date
from riskwatch.operators.distributions import compare_distributions
from riskwatch.plans.messages import requests_of
from riskwatch.plans.split import DEFAULT_START, filter_train_period
from riskwatch.plans.transactions import transaction_features
from riskwatch.session import read_back, run_dir
from riskwatch.sources.feedback import first_scorings, read_scored_feedback

#: Larger differences than rounding makes.
TOLERANCE = 1e-5


def feature_drift_report(spark: SparkSession, tables_dir: str, start=DEFAULT_START, delta_train: int = 7) -> DataFrame:
    """How far each day's scored requests are from the training period, feature by feature.

    One row per day (UTC) and feature: the numbers of rows, both quartiles,
    and the largest difference between the shares of rows up to any value. A
    day far from the training period asks for an early retraining.
    """
    scored = first_scorings(read_scored_feedback(spark, tables_dir), ["scored_at"]).withColumn("day", utc_date("scored_at"))
    features = transaction_features(spark, tables_dir, targets=filter_train_period(spark, tables_dir, start, delta_train))
    return compare_distributions(scored, replace_missing(features, C.FEATURES), "day", C.FEATURES).select(
        "day", "feature", F.col("sample_rows").alias("scored_rows"), F.col("baseline_rows").alias("train_rows"),
        F.col("sample_quartiles").alias("scored_quartiles"), F.col("baseline_quartiles").alias("train_quartiles"), "distance")


def feature_skew_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the features that requests carry differ from those computed from the history, one row per feature.

    Each request counts once, as first sent; requests whose transaction has
    no features are left out.
    """
    requests = requests_of(spark, tables_dir)
    sent = requests.groupBy("request_id").agg(
        *[F.min_by(name, "offset").alias(name) for name in [C.TRANSACTION_ID, *C.FEATURES]])
    path = run_dir(spark, "skew_requests")
    sent.write.parquet(path)  # read for the features' history and for the comparison
    sent = replace_missing(read_back(spark, path, sent), C.FEATURES)
    computed = transaction_features(spark, tables_dir, targets=sent)
    pairs = sent.join(computed.withColumnsRenamed({name: f"_{name}" for name in C.FEATURES}), C.TRANSACTION_ID)

    def compared(name: str):
        difference = F.col(name).cast("double") - F.col(f"_{name}").cast("double")
        return F.struct(F.lit(name).alias("feature"), F.count(difference).alias("compared"),
                        F.count_if(F.abs(difference) > TOLERANCE).alias("differing"),
                        F.avg(difference).alias("mean_difference"), F.max(F.abs(difference)).alias("max_difference"))

    return pairs.agg(F.array(*map(compared, C.FEATURES)).alias("_found")).select(F.inline("_found"))
