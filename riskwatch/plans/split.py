"""Jobs of the time-based train and test split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.operators import split as sp
from riskwatch.operators.transactions import unique_transactions, unique_where
from riskwatch.session import read_back, run_dir
from riskwatch.sources.transactions import read_transactions

DEFAULT_START = "2025-04-01T00:00:00"
SPLIT_COLUMNS = [C.CUSTOMER_ID, C.TX_DATETIME, C.TX_TIME_DAYS, C.TX_FRAUD]


def _unique(spark: SparkSession, tables_dir: str, cols=SPLIT_COLUMNS) -> DataFrame:
    return unique_transactions(read_transactions(spark, tables_dir), cols)


def _train(spark: SparkSession, tables_dir: str, start, delta_train: int) -> DataFrame:
    return unique_where(read_transactions(spark, tables_dir), sp.in_train_period(start, delta_train), SPLIT_COLUMNS)


def split_history(spark: SparkSession, tables_dir: str, start=DEFAULT_START, delta_train: int = 7,
                  delta_delay: int = 7, delta_test: int = 7) -> DataFrame:
    """The unique transactions that a split can depend on, written once.

    These are the training period's rows and those of the reveal and test
    days, whichever of the period's days turns out to be the first. Every
    part of a split is cut from this table, so the history is deduplicated
    once and only in the part that matters.
    """
    raw, training = read_transactions(spark, tables_dir), sp.in_train_period(start, delta_train)
    first, last = raw.where(training).agg(F.min(C.TX_TIME_DAYS), F.max(C.TX_TIME_DAYS)).first()
    needed = training
    if first is not None:
        needed = needed | F.col(C.TX_TIME_DAYS).between(first + delta_train - 1,
                                                        last + delta_train + delta_delay + delta_test - 1)
    rows, path = unique_where(raw, needed, SPLIT_COLUMNS), run_dir(spark, "split_history")
    rows.write.parquet(path)
    return read_back(spark, path, rows)


def filter_train_period(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                        delta_train: int = 7) -> DataFrame:
    """Transactions of the training period ``[start, start + delta_train days)``."""
    return _train(spark, tables_dir, start, delta_train).select(
        C.TRANSACTION_ID, C.CUSTOMER_ID, C.TX_DATETIME, C.TX_TIME_DAYS, C.TX_FRAUD)


def first_train_day(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                    delta_train: int = 7) -> DataFrame:
    """One row: the smallest day index of the training rows, and their number."""
    return sp.first_train_day(_train(spark, tables_dir, start, delta_train))


def test_day_rows(spark: SparkSession, tables_dir: str, start=DEFAULT_START, delta_train: int = 7,
                  delta_delay: int = 7, delta_test: int = 7) -> DataFrame:
    """Rows of each test day and label-reveal day, by offset from the first training day."""
    rows = split_history(spark, tables_dir, start, delta_train, delta_delay, delta_test)
    d0 = sp.first_train_day(sp.train_rows(rows, start, delta_train))
    return sp.test_day_rows(rows, d0, delta_train, delta_delay, delta_test)


def blocklist_timeline(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                       delta_train: int = 7, delta_delay: int = 7, delta_test: int = 7) -> DataFrame:
    """For each customer known to be defrauded in time, the first blocked test day."""
    rows = split_history(spark, tables_dir, start, delta_train, delta_delay, delta_test)
    d0 = sp.first_train_day(sp.train_rows(rows, start, delta_train))
    return sp.blocklist(rows, d0, start, delta_train, delta_delay, delta_test)


def exclude_known_defrauded(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                            delta_train: int = 7, delta_delay: int = 7,
                            delta_test: int = 7) -> DataFrame:
    """Per test day: rows, rows dropped for blocked customers, rows and frauds kept."""
    rows = split_history(spark, tables_dir, start, delta_train, delta_delay, delta_test)
    d0 = sp.first_train_day(sp.train_rows(rows, start, delta_train))
    test = sp.test_rows(rows, d0, delta_train, delta_delay, delta_test)
    blocked = sp.blocklist(rows, d0, start, delta_train, delta_delay, delta_test)
    flagged = sp.flag_blocked(test, blocked)
    return (flagged.groupBy(C.TX_TIME_DAYS)
            .agg(F.count(F.lit(1)).alias("day_rows"),
                 F.count_if(F.col("blocked")).alias("dropped"),
                 F.count_if(~F.col("blocked")).alias("kept"),
                 F.count_if(~F.col("blocked") & (F.col(C.TX_FRAUD) == 1)).alias("kept_fraud")))


def delayed_train_test_split(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                             delta_train: int = 7, delta_delay: int = 7,
                             delta_test: int = 7) -> DataFrame:
    """Training week and delayed test week, known victims removed from the test."""
    rows = split_history(spark, tables_dir, start, delta_train, delta_delay, delta_test)
    return sp.delayed_split(rows, start, delta_train, delta_delay, delta_test)


def period_calendar(spark: SparkSession, tables_dir: str, start: dt.date | str = "2025-04-01",
                    delta_train: int = 7, delta_delay: int = 7, delta_test: int = 7) -> DataFrame:
    """Calendar period of each transaction: train, delay, test or none."""
    return sp.period_calendar(_unique(spark, tables_dir, [C.TX_DATETIME]), start,
                              delta_train, delta_delay, delta_test)


def day_index(spark: SparkSession, tables_dir: str, origin: dt.date | str = "2025-03-01") -> DataFrame:
    """Whole days from ``origin`` to each transaction, checked against the stored index."""
    return sp.day_index(_unique(spark, tables_dir, [C.TX_DATETIME, C.TX_TIME_DAYS]), origin)


def defrauded_customers(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                        end="2025-04-08T00:00:00") -> DataFrame:
    """Customers with at least one fraud in ``[start, end)`` and their fraud count."""
    frauds = unique_where(read_transactions(spark, tables_dir), sp.fraud_between(start, end),
                          [C.CUSTOMER_ID, C.TX_DATETIME, C.TX_FRAUD])
    return sp.defrauded_customers(frauds, start, end)
