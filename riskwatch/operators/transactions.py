"""Transaction-level cleaning: one row per transaction, and the quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch import columns as C


def unique_transactions(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per TRANSACTION_ID with ``cols`` of its earliest delivery.

    A transaction re-delivered in a later file may differ from its first
    delivery (a time or terminal filled in or lost), so every column is taken
    from the copy with the smallest ``file_date``. Each column is its own
    ``min_by`` over fixed-width values, which keeps the aggregate a hash
    aggregate that combines map-side: a hot id collapses before the shuffle.
    """
    keep = [c for c in (cols or [c for c in df.columns if c != C.FILE_DATE])
            if c not in (C.TRANSACTION_ID, C.FILE_DATE)]
    order = F.col(C.FILE_DATE)
    if not keep:
        return df.select(C.TRANSACTION_ID).distinct()
    return df.groupBy(C.TRANSACTION_ID).agg(*[F.min_by(F.col(c), order).alias(c) for c in keep])


def unique_where(df: DataFrame, condition: Column, cols: Sequence[str]) -> DataFrame:
    """One row per TRANSACTION_ID whose earliest delivery meets ``condition``, which reads ``cols`` only.

    The condition first goes to the scan, on any delivery, for the smallest
    and the greatest id that can qualify; then only rows between these two
    are gathered and deduplicated. Ids ascend with time, so for a period that
    is about the period's own rows, and the result is right for any ids.
    """
    low, high = df.where(condition).agg(F.min(C.TRANSACTION_ID), F.max(C.TRANSACTION_ID)).first()
    id_ = F.col(C.TRANSACTION_ID)
    reached = id_.isNull() if low is None else id_.isNull() | id_.between(low, high)
    return unique_transactions(df.where(reached), cols).where(condition)


QUARANTINE_REASONS = ("null_datetime", "null_terminal", "repeated")


def quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (clean rows, quarantine counts).

    Checks, first failure wins: ``null_datetime``, ``null_terminal``, then
    ``repeated`` for every further row identical in all columns to an earlier
    one. The quarantine has one row per (TRANSACTION_ID, file_date, reason)
    with ``copies``, the number of rows set aside. Clean rows are the first
    row of each set of identical rows that fails neither null check, passed
    on unchanged. A -1 marker is not a failure.

    Identical rows are counted by one aggregate over all columns, which
    combines map-side, so a large set of copies never gathers in one task.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    reason = (F.when(F.col(C.TX_DATETIME).isNull(), F.lit("null_datetime"))
              .when(F.col(C.TERMINAL_ID).isNull(), F.lit("null_terminal"))
              .when(F.col("_n") > 1, F.lit("repeated")))
    copies = F.when(F.col(C.TX_DATETIME).isNull() | F.col(C.TERMINAL_ID).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)
    tagged = groups.select(*cols, "_n", reason.alias("reason"), copies.alias("copies"))
    bad = (tagged.where(F.col("reason").isNotNull())
           .groupBy(C.TRANSACTION_ID, C.FILE_DATE, "reason")
           .agg(F.sum("copies").cast("long").alias("copies")))
    clean = (tagged.where(F.col(C.TX_DATETIME).isNotNull() & F.col(C.TERMINAL_ID).isNotNull())
             .select(*cols))
    return clean, bad
