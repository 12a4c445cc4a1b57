"""Jobs over the transaction history: cleaning, scans and features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.functions.missing import replace_missing
from riskwatch.functions.time import MICROS_PER_DAY
from riskwatch.operators import features as feat
from riskwatch.operators.transactions import quarantine, unique_transactions, unique_where
from riskwatch.session import run_dir
from riskwatch.sources import transactions as src
from riskwatch.sources.layout import clustered_by_date


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction: the earliest delivery, with its delivery count."""
    return src.earliest_delivery(src.read_transactions(spark, tables_dir))


def replace_missing_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with each numeric -1 replaced by 0 of the same type."""
    return replace_missing(src.read_transactions(spark, tables_dir))


def quarantine_bad_transactions(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Set aside rows unfit for the split and features, each with a reason.

    Writes ``quarantine`` (the set-aside counts) and ``clean`` (rows passed on
    unchanged) under ``out_dir`` and returns the quarantine table.
    """
    out = out_dir or run_dir(spark, "quarantine")
    clean, bad = quarantine(src.read_transactions(spark, tables_dir))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    (clustered_by_date(clean, C.FILE_DATE, C.TRANSACTION_ID)
     .write.mode("overwrite").partitionBy(C.FILE_DATE).parquet(f"{out}/clean"))
    return spark.read.parquet(f"{out}/quarantine")


def load_transaction_history(spark: SparkSession, tables_dir: str,
                             first: dt.date | str = "2025-03-01",
                             last: dt.date | str = "2025-04-29",
                             history_path: str | None = None) -> DataFrame:
    """Load a file-date range into the clean history table and return the range.

    The table at ``history_path`` is partitioned by ``file_date``; a rerun
    replaces the range's dates, also those that have no rows any more, and
    leaves the other dates as they were.
    """
    return _store_history(src.scan_daily_range(spark, tables_dir, first, last), first, last, history_path)


def _store_history(delivered: DataFrame, first, last, history_path: str | None) -> DataFrame:
    path = history_path or run_dir(delivered.sparkSession, "history")
    src.write_history(delivered, path, first, last)
    return src.read_history(delivered.sparkSession, path, first, last)


def load_daily_text_files(spark: SparkSession, folder: str, first: dt.date | str = "2025-04-01",
                          last: dt.date | str = "2025-04-21", history_path: str | None = None,
                          rejects_path: str | None = None) -> DataFrame:
    """Load a range of tab-separated daily files into the clean history table and return the range.

    Broken lines go to ``rejects_path`` with the name of their file.
    """
    delivered, rejects = src.read_daily_text_files(spark, folder, first, last)
    rejects.write.mode("overwrite").parquet(rejects_path or run_dir(spark, "rejected_lines"))
    return _store_history(delivered, first, last, history_path)


def confirmed_fraud_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions confirmed as fraud, one row each; markers and nulls kept."""
    rows = unique_transactions(src.read_transactions(spark, tables_dir),
                               [C.CUSTOMER_ID, C.TERMINAL_ID, C.TX_TIME_DAYS, C.TX_FRAUD_SCENARIO, C.TX_FRAUD])
    return rows.where(F.col(C.TX_FRAUD) == 1).drop(C.TX_FRAUD)


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class index of each transaction: fraud is always 1.0, legitimate 0.0."""
    rows = unique_transactions(src.read_transactions(spark, tables_dir), [C.TX_FRAUD])
    label = (F.when(F.col(C.TX_FRAUD) == 1, F.lit(1.0))
             .when(F.col(C.TX_FRAUD) == 0, F.lit(0.0)))
    return rows.select(C.TRANSACTION_ID, label.alias("label"))


def calendar_flags(spark: SparkSession, tables_dir: str, last_night_hour: int = 6) -> DataFrame:
    """Weekend and night flags of each transaction with a known time."""
    rows = (unique_transactions(src.read_transactions(spark, tables_dir), [C.TX_DATETIME])
            .where(F.col(C.TX_DATETIME).isNotNull()))
    return feat.calendar_flags(rows, last_night_hour).select(C.TRANSACTION_ID, "TX_DURING_WEEKEND",
                                                             "TX_DURING_NIGHT")


def _feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = unique_transactions(src.read_transactions(spark, tables_dir),
                               [C.TX_DATETIME, C.CUSTOMER_ID, C.TERMINAL_ID, C.TX_AMOUNT, C.TX_FRAUD])
    return feat.feature_input(rows)


def customer_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean amount of each customer's last 1, 7 and 30 days."""
    return feat.window_features(_feature_rows(spark, tables_dir), terminals=False)


def terminal_risk(spark: SparkSession, tables_dir: str, delay_days: int = 7) -> DataFrame:
    """Count and fraud rate of each terminal over 1, 7 and 30 days before a delay."""
    return feat.window_features(_feature_rows(spark, tables_dir), delay_days=delay_days, customers=False)


def compute_features(spark: SparkSession, tables_dir: str, delay_days: int = 7,
                     last_night_hour: int = 6,
                     targets: DataFrame | None = None) -> DataFrame:
    """The fifteen features of every transaction with a known time.

    With ``targets``, only those transactions (by TRANSACTION_ID) are
    featurized. Their ids bound their times, and the times the part of the
    history that their windows reach; both bounds go to the scan.
    """
    raw = src.read_transactions(spark, tables_dir)
    cols = [C.TX_DATETIME, C.CUSTOMER_ID, C.TERMINAL_ID, C.TX_AMOUNT, C.TX_FRAUD]
    if targets is None:
        rows = unique_transactions(raw, cols)
    else:
        low, high = targets.agg(F.min(C.TRANSACTION_ID), F.max(C.TRANSACTION_ID)).first()
        time = F.unix_micros(C.TX_DATETIME)
        first, last = raw.where(F.col(C.TRANSACTION_ID).between(low, high)).agg(F.min(time), F.max(time)).first()
        reach = (delay_days + max(C.WINDOW_DAYS)) * MICROS_PER_DAY
        begin, end = (F.timestamp_micros(F.lit(at).cast("long")) for at in
                      (None if first is None else first - reach, last))
        rows = unique_where(raw, F.col(C.TX_DATETIME).between(begin, end), cols)
    return feat.transaction_features(rows, delay_days, last_night_hour, targets)


def transaction_features(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                         delay_days: int = 7, last_night_hour: int = 6,
                         targets: DataFrame | None = None) -> DataFrame:
    """Write the feature table keyed by TRANSACTION_ID and return it.

    The written table cuts the lineage of the window computation, so later
    jobs (training, scoring, replay) read it instead of recomputing it.
    ``targets`` limits the table to those transactions.
    """
    path = out_path or run_dir(spark, "features")
    (compute_features(spark, tables_dir, delay_days, last_night_hour, targets)
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction's features as one array of 15 doubles in model order."""
    return feat.feature_arrays(compute_features(spark, tables_dir))
