"""Scored requests with the labels that were confirmed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.functions.missing import replace_missing
from riskwatch.session import table_path


def read_scored_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scored requests, as stored."""
    return spark.read.parquet(table_path(tables_dir, "scored_feedback"))


def first_scorings(rows: DataFrame, cols: list[str] = ()) -> DataFrame:
    """One row per TRANSACTION_ID, that of its first scoring, with ``cols`` and the features (-1 read as 0)."""
    picked = [F.min_by(name, "scoring_id").alias(name) for name in [*cols, *C.FEATURES]]
    return replace_missing(rows.groupBy(C.TRANSACTION_ID).agg(*picked), C.FEATURES)
