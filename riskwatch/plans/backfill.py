"""Add a daily file that arrived late to the table of terminal risk features.

Only the late file's date is written. Only the part of the history is read
that its transactions look back on, and of that only their terminals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.functions.time import MICROS_PER_DAY, as_date
from riskwatch.operators import features as feat
from riskwatch.operators.transactions import unique_transactions, unique_where
from riskwatch.session import path_exists, read_back, run_dir
from riskwatch.sources.layout import clustered_by_date
from riskwatch.sources.transactions import read_transactions

RISK_COLUMNS = [C.TX_DATETIME, C.CUSTOMER_ID, C.TERMINAL_ID, C.TX_AMOUNT, C.TX_FRAUD]


def write_terminal_risk(delivered: DataFrame, path: str, delay_days: int = 7) -> None:
    """Write the risk features of all transactions, each under the date of its earliest file."""
    rows = unique_transactions(delivered.withColumn("_first", F.col(C.FILE_DATE)), [*RISK_COLUMNS, "_first"])
    rows = feat.feature_input(rows)
    risk = feat.window_features(rows.drop("_first"), delay_days=delay_days, customers=False)
    dated = risk.join(rows.select(C.TRANSACTION_ID, F.col("_first").alias(C.FILE_DATE)), C.TRANSACTION_ID)
    clustered_by_date(dated, C.FILE_DATE, C.TRANSACTION_ID).write.partitionBy(C.FILE_DATE).parquet(path)


def late_transactions(delivered: DataFrame, late_date: dt.date) -> DataFrame:
    """The transactions that only the file of ``late_date`` holds."""
    is_late, id_ = F.col(C.FILE_DATE) == F.lit(late_date), F.col(C.TRANSACTION_ID)
    late = unique_transactions(delivered.where(is_late), RISK_COLUMNS)
    low, high = delivered.where(is_late).agg(F.min(C.TRANSACTION_ID), F.max(C.TRANSACTION_ID)).first()
    others = delivered.where(~is_late & id_.between(F.lit(low).cast("long"), F.lit(high).cast("long")))
    return late.join(others.select(C.TRANSACTION_ID), C.TRANSACTION_ID, "left_anti")


def add_late_file(delivered: DataFrame, path: str, late_date: dt.date, delay_days: int = 7) -> None:
    """Compute the features of one file's own transactions over all files, and write them as that date's partition."""
    spark = delivered.sparkSession
    late, late_path = feat.feature_input(late_transactions(delivered, late_date)), run_dir(spark, "late_transactions")
    late.write.parquet(late_path)
    late = read_back(spark, late_path, late)

    reach, time = delay_days + max(C.WINDOW_DAYS), F.unix_micros(C.TX_DATETIME)
    first, last = late.agg(F.min(time) - reach * MICROS_PER_DAY, F.max(time)).first()
    begin, end = (F.timestamp_micros(F.lit(at).cast("long")) for at in (first, last))
    history = feat.feature_input(unique_where(delivered, F.col(C.TX_DATETIME).between(begin, end), RISK_COLUMNS))
    terminals = late.select(F.col(C.TERMINAL_ID).alias("_terminal")).distinct()
    marked = feat.history_for(history, late, reach).join(terminals, F.col(C.TERMINAL_ID) == F.col("_terminal"), "left")
    needed = marked.where(F.col(feat.TARGET) | F.col("_terminal").isNotNull()).drop("_terminal")
    risk = feat.window_features(needed, delay_days=delay_days, customers=False)
    risk.write.mode("overwrite").parquet(f"{path}/{C.FILE_DATE}={late_date:%Y-%m-%d}")


def terminal_risk_backfill(spark: SparkSession, tables_dir: str, late_date: dt.date | str = "2025-04-15",
                           risk_path: str | None = None) -> DataFrame:
    """The terminal risk table after the file of ``late_date`` came in after all others.

    The table at ``risk_path`` is first made from the other files if it is not
    there. Rows of other dates stay as they were. Another run for the same
    date gives the same table; a date without a file adds nothing.
    """
    delivered, day, path = read_transactions(spark, tables_dir), as_date(late_date), risk_path or run_dir(spark, "terminal_risk")
    if not path_exists(spark, path):
        write_terminal_risk(delivered.where(F.col(C.FILE_DATE) != F.lit(day)), path)
    add_late_file(delivered, path, day)
    names = [name for n in C.WINDOW_DAYS for name in (C.terminal_count(n), C.terminal_risk(n))]
    schema = f"{C.TRANSACTION_ID} long, {', '.join(f'{name} double' for name in names)}, {C.FILE_DATE} date"
    return spark.read.schema(schema).parquet(path).select(C.FILE_DATE, C.TRANSACTION_ID, *names)
