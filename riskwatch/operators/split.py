"""Time-based train and test sets that allow for late fraud labels.

With start ``S`` and period lengths ``delta_train``, ``delta_delay`` and
``delta_test`` (days):

* training rows have ``S <= TX_DATETIME < S + delta_train``;
* ``d0`` is the smallest ``TX_TIME_DAYS`` among them (an empty first day moves
  every later day);
* test day ``i`` (``0 <= i < delta_test``) is ``d0 + delta_train + delta_delay + i``;
* a customer is blocked from the whole test week by a training fraud, and
  from day ``f + delta_delay + 1`` by a fraud on day ``f`` with
  ``d0 + delta_train - 1 <= f <= d0 + delta_train + delta_test - 2`` (the label
  becomes known after the delay); nobody leaves the blocklist;
* test rows are rows of a test day whose customer is not yet blocked.

``d0`` is a one-row aggregate attached with a broadcast cross join (its size
is one row by construction). The blocklist has one row per customer and is
joined with an anti join that Spark may broadcast or shuffle, and that
adaptive execution splits when a customer is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.functions.time import MICROS_PER_DAY, as_date, epoch_day_of, instant_micros, micros, utc_epoch_day


def in_train_period(start: dt.datetime | str, delta_train: int = 7):
    """Predicate ``start <= TX_DATETIME < start + delta_train days`` (nulls never match)."""
    lo = instant_micros(start)
    hi = lo + delta_train * MICROS_PER_DAY
    t = F.col(C.TX_DATETIME)
    return (t >= F.timestamp_micros(F.lit(lo))) & (t < F.timestamp_micros(F.lit(hi)))


def train_rows(unique_tx: DataFrame, start, delta_train: int = 7) -> DataFrame:
    return unique_tx.where(in_train_period(start, delta_train))


def first_train_day(train: DataFrame) -> DataFrame:
    """One row: ``d0`` (null when there are no training rows) and ``train_rows``."""
    return train.agg(F.min(C.TX_TIME_DAYS).cast("int").alias("d0"),
                     F.count(F.lit(1)).alias("train_rows"))


def with_d0(rows: DataFrame, d0: DataFrame) -> DataFrame:
    """Attach the one-row ``d0`` to every row (a broadcast of one row)."""
    return rows.crossJoin(F.broadcast(d0.select("d0")))


def test_day_rows(unique_tx: DataFrame, d0: DataFrame, delta_train: int = 7,
                  delta_delay: int = 7, delta_test: int = 7) -> DataFrame:
    """Rows of each test day and each label-reveal day, by offset from ``d0``.

    One row per (transaction, role, day offset) with role ``test`` or
    ``reveal``; ``d0`` null gives no rows.
    """
    rows = with_d0(unique_tx.select(C.TRANSACTION_ID, C.TX_TIME_DAYS), d0)
    test_i = F.col(C.TX_TIME_DAYS) - (F.col("d0") + delta_train + delta_delay)
    reveal_i = F.col(C.TX_TIME_DAYS) - (F.col("d0") + delta_train - 1)
    roles = F.array(F.struct(F.lit("test").alias("role"), test_i.alias("day_offset")),
                    F.struct(F.lit("reveal").alias("role"), reveal_i.alias("day_offset")))
    return (rows.select(C.TRANSACTION_ID, C.TX_TIME_DAYS, F.explode(roles).alias("_r"))
            .where((F.col("_r.day_offset") >= 0) & (F.col("_r.day_offset") < delta_test))
            .select(C.TRANSACTION_ID, F.col("_r.role").alias("role"),
                    F.col("_r.day_offset").cast("int").alias("day_offset"), C.TX_TIME_DAYS))


def test_rows(unique_tx: DataFrame, d0: DataFrame, delta_train: int = 7, delta_delay: int = 7,
              delta_test: int = 7) -> DataFrame:
    """Rows of the test days, blocked customers included; ``d0`` null gives none."""
    offset = F.col(C.TX_TIME_DAYS) - (F.col("d0") + delta_train + delta_delay)
    return with_d0(unique_tx, d0).where((offset >= 0) & (offset < delta_test)).drop("d0")


def blocklist(unique_tx: DataFrame, d0: DataFrame, start, delta_train: int = 7,
              delta_delay: int = 7, delta_test: int = 7) -> DataFrame:
    """First test day from which each known-defrauded customer is excluded."""
    frauds = with_d0(unique_tx.where(F.col(C.TX_FRAUD) == 1)
                     .select(C.CUSTOMER_ID, C.TX_DATETIME, C.TX_TIME_DAYS), d0)
    f = F.col(C.TX_TIME_DAYS)
    first_test = F.col("d0") + delta_train + delta_delay
    revealed = (f >= F.col("d0") + delta_train - 1) & (f <= F.col("d0") + delta_train + delta_test - 2)
    blocked_from = (F.when(in_train_period(start, delta_train), first_test)
                    .when(revealed, f + delta_delay + 1))
    return (frauds.select(C.CUSTOMER_ID, blocked_from.alias("blocked_from_day"))
            .where(F.col("blocked_from_day").isNotNull())
            .groupBy(C.CUSTOMER_ID)
            .agg(F.min("blocked_from_day").cast("int").alias("blocked_from_day")))


def flag_blocked(test_rows: DataFrame, blocked: DataFrame) -> DataFrame:
    """Add ``blocked``: the row's customer is on the blocklist on its day."""
    b = blocked.select(F.col(C.CUSTOMER_ID).alias("_cust"), "blocked_from_day")
    joined = test_rows.join(b, test_rows[C.CUSTOMER_ID] == b["_cust"], "left")
    is_blocked = F.coalesce(F.col("blocked_from_day") <= F.col(C.TX_TIME_DAYS), F.lit(False))
    return joined.withColumn("blocked", is_blocked).drop("_cust", "blocked_from_day")


def exclude_blocked(test_rows: DataFrame, blocked: DataFrame) -> DataFrame:
    """Test rows whose customer is not blocked on the row's day (anti join)."""
    cond = ((test_rows[C.CUSTOMER_ID] == blocked[C.CUSTOMER_ID])
            & (blocked["blocked_from_day"] <= test_rows[C.TX_TIME_DAYS]))
    return test_rows.join(blocked, cond, "left_anti")


def delayed_split(unique_tx: DataFrame, start, delta_train: int = 7, delta_delay: int = 7,
                  delta_test: int = 7) -> DataFrame:
    """Training and test rows with a ``split`` column, ``train`` or ``test``.

    ``unique_tx`` has one row per transaction with at least TRANSACTION_ID,
    CUSTOMER_ID, TX_DATETIME, TX_TIME_DAYS and TX_FRAUD.
    """
    base = unique_tx.select(C.TRANSACTION_ID, C.CUSTOMER_ID, C.TX_DATETIME, C.TX_TIME_DAYS, C.TX_FRAUD)
    train = train_rows(base, start, delta_train)
    d0 = first_train_day(train)
    test = test_rows(base, d0, delta_train, delta_delay, delta_test)
    test = exclude_blocked(test, blocklist(base, d0, start, delta_train, delta_delay, delta_test))
    cols = [C.TRANSACTION_ID, C.CUSTOMER_ID, C.TX_TIME_DAYS, C.TX_FRAUD]
    return (train.select(*cols, F.lit("train").alias("split"))
            .unionByName(test.select(*cols, F.lit("test").alias("split"))))


def rolling_splits(unique_tx: DataFrame, first: dt.date, starts: int, step: int = 7, delta_train: int = 7,
                   delta_delay: int = 7, delta_test: int = 7) -> DataFrame:
    """The rows of :func:`delayed_split` for several start dates, ``step`` days apart, in one pass.

    A transaction has one row for each split it takes part in, with its
    ``start_date``. Which training periods hold a row follows from its time;
    its test and reveal days are looked up in a table with a few rows for each
    start date.
    """
    base = unique_tx.select(C.TRANSACTION_ID, C.CUSTOMER_ID, C.TX_DATETIME, C.TX_TIME_DAYS, C.TX_FRAUD)
    passed = micros(C.TX_DATETIME) - instant_micros(first)
    newest = F.least(F.floor(passed / (step * MICROS_PER_DAY)), F.lit(starts - 1))
    oldest = F.greatest(F.floor((passed - delta_train * MICROS_PER_DAY) / (step * MICROS_PER_DAY)) + 1, F.lit(0))
    train = base.where(F.col(C.TX_DATETIME).isNotNull() & (newest >= oldest)).withColumn("start", F.explode(F.sequence(oldest, newest)))

    first_test = F.col("d0") + delta_train + delta_delay
    d0 = train.groupBy("start").agg(F.min(C.TX_TIME_DAYS).alias("d0"))

    def days(begin: Column) -> DataFrame:  # a few days for each start date
        return F.broadcast(d0.select("start", first_test.alias("first_test"),
                                     F.explode(F.sequence(begin, begin + delta_test - 1)).alias(C.TX_TIME_DAYS)))

    frauds = base.where(F.col(C.TX_FRAUD) == 1)
    revealed = frauds.join(days(F.col("d0") + delta_train - 1), C.TX_TIME_DAYS).select(
        "start", C.CUSTOMER_ID, (F.col(C.TX_TIME_DAYS) + delta_delay + 1).alias("blocked_from_day"))
    learned = train.where(F.col(C.TX_FRAUD) == 1).join(F.broadcast(d0), "start").select(
        "start", C.CUSTOMER_ID, first_test.alias("blocked_from_day"))
    blocked = revealed.unionByName(learned).groupBy("start", C.CUSTOMER_ID).agg(F.min("blocked_from_day").alias("blocked_from_day"))

    test = base.join(days(first_test), C.TX_TIME_DAYS)
    known = ((test["start"] == blocked["start"]) & (test[C.CUSTOMER_ID] == blocked[C.CUSTOMER_ID])
             & (blocked["blocked_from_day"] <= test[C.TX_TIME_DAYS]))
    cols = [F.date_add(F.lit(first), (F.col("start") * step).cast("int")).alias("start_date"),
            C.TRANSACTION_ID, C.CUSTOMER_ID, C.TX_TIME_DAYS, C.TX_FRAUD]
    return train.select(*cols, F.lit("train").alias("split")).unionByName(
        test.join(blocked, known, "left_anti").select(*cols, F.lit("test").alias("split")))


def period_calendar(unique_tx: DataFrame, start: dt.date | str, delta_train: int = 7,
                    delta_delay: int = 7, delta_test: int = 7) -> DataFrame:
    """Tag each row with its calendar period by the UTC date of TX_DATETIME."""
    s = epoch_day_of(as_date(start))
    bounds = [("train", s, s + delta_train - 1),
              ("delay", s + delta_train, s + delta_train + delta_delay - 1),
              ("test", s + delta_train + delta_delay, s + delta_train + delta_delay + delta_test - 1)]
    day = utc_epoch_day(C.TX_DATETIME)
    period = F.lit("none")
    first = F.lit(None).cast("int")
    last = F.lit(None).cast("int")
    for name, lo, hi in reversed(bounds):
        inside = day.between(lo, hi)
        period = F.when(inside, F.lit(name)).otherwise(period)
        first = F.when(inside, F.lit(lo)).otherwise(first)
        last = F.when(inside, F.lit(hi)).otherwise(last)
    return unique_tx.select(
        C.TRANSACTION_ID,
        F.coalesce(period, F.lit("none")).alias("period"),
        F.date_from_unix_date(first).alias("period_first"),
        F.date_from_unix_date(last).alias("period_last"),
    )


def day_index(unique_tx: DataFrame, origin: dt.date | str) -> DataFrame:
    """Whole UTC calendar days from ``origin`` to each row's event time."""
    idx = (utc_epoch_day(C.TX_DATETIME) - F.lit(epoch_day_of(as_date(origin)))).cast("int")
    return unique_tx.select(C.TRANSACTION_ID, idx.alias("day_index"),
                            (idx == F.col(C.TX_TIME_DAYS)).alias("matches_stored"))


def fraud_between(start, end) -> Column:
    """Predicate: a fraud with ``start <= TX_DATETIME < end``."""
    t = F.col(C.TX_DATETIME)
    return ((F.col(C.TX_FRAUD) == 1) & (t >= F.timestamp_micros(F.lit(instant_micros(start))))
            & (t < F.timestamp_micros(F.lit(instant_micros(end)))))


def defrauded_customers(unique_tx: DataFrame, start, end) -> DataFrame:
    """Distinct customers with a fraud in ``[start, end)``, with their fraud count."""
    return (unique_tx.where(fraud_between(start, end))
            .groupBy(C.CUSTOMER_ID).agg(F.count(F.lit(1)).alias("frauds")))
