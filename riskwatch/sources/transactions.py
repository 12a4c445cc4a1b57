"""Transaction history: daily files, scans by file date, the history table.

The daily files are the service's raw input: one file per day, named by its
date, whose rows are delivered as they arrived (late rows sit in a later file,
and some rows are delivered twice). At rest they are a Parquet table with a
``file_date`` column; a deployment partitions that table by ``file_date`` so
that the date predicates below prune whole folders. Tab-separated files named
``YYYY-MM-DD.csv`` are read by :func:`read_daily_text_files`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwatch import columns as C
from riskwatch.functions.missing import replace_missing
from riskwatch.functions.time import as_date
from riskwatch.session import path_exists, read_back, table_path
from riskwatch.sources.layout import clustered_by_date

TRANSACTION_SCHEMA = T.StructType([
    T.StructField(C.TRANSACTION_ID, T.LongType()),
    T.StructField(C.TX_DATETIME, T.TimestampType()),
    T.StructField(C.CUSTOMER_ID, T.LongType()),
    T.StructField(C.TERMINAL_ID, T.LongType()),
    T.StructField(C.TX_AMOUNT, T.DoubleType()),
    T.StructField(C.TX_TIME_SECONDS, T.LongType()),
    T.StructField(C.TX_TIME_DAYS, T.IntegerType()),
    T.StructField(C.TX_FRAUD, T.IntegerType()),
    T.StructField(C.TX_FRAUD_SCENARIO, T.IntegerType()),
    T.StructField(C.FILE_DATE, T.DateType()),
])


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered transaction rows, as stored (copies, -1 and nulls kept)."""
    return spark.read.parquet(table_path(tables_dir, "card_transactions"))


def in_file_range(df: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Rows of the files dated from ``first`` to ``last``, both included.

    The predicate is on the stored ``file_date`` column only, so it reaches the
    Parquet scan (partition pruning on a partitioned table, row-group
    skipping otherwise). Rows are chosen by file, never by event time.
    """
    return df.where(F.col(C.FILE_DATE).between(F.lit(as_date(first)), F.lit(as_date(last))))


def scan_daily_range(spark: SparkSession, tables_dir: str,
                     first: dt.date | str = "2025-04-01",
                     last: dt.date | str = "2025-04-21") -> DataFrame:
    """Every row of the daily files dated in ``[first, last]``, exactly as delivered."""
    return in_file_range(read_transactions(spark, tables_dir), first, last)


def scan_current_day(spark: SparkSession, tables_dir: str,
                     as_of: dt.date | str = "2025-04-29") -> DataFrame:
    """Every row of the file dated ``as_of``; the caller supplies the date."""
    day = as_date(as_of)
    return read_transactions(spark, tables_dir).where(F.col(C.FILE_DATE) == F.lit(day))


def file_age_days(spark: SparkSession, tables_dir: str,
                  as_of: dt.date | str = "2025-04-29") -> DataFrame:
    """Each daily file's age in days relative to ``as_of``, with its row count."""
    day = as_date(as_of)
    return (read_transactions(spark, tables_dir)
            .groupBy(C.FILE_DATE)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(C.FILE_DATE,
                    F.datediff(F.lit(day), F.col(C.FILE_DATE)).cast("int").alias("age_days"),
                    "rows"))


def _typed(text: Column, data_type: T.DataType) -> Column:
    """A field's value, null if empty; whole numbers may be written as ``2.0``, times are UTC."""
    text = F.nullif(text, F.lit(""))
    if isinstance(data_type, T.TimestampType):
        return F.concat(text, F.lit("Z")).try_cast(data_type)
    if isinstance(data_type, T.DoubleType):
        return text.try_cast(data_type)
    return F.coalesce(text.try_cast(data_type), text.try_cast("double").try_cast(data_type))


def read_daily_text_files(spark: SparkSession, folder: str, first: dt.date | str, last: dt.date | str,
                          sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """(transaction rows, rejected lines) of the files ``YYYY-MM-DD.csv`` dated in a range.

    Files outside the range are not opened. Each file's header line says which
    field is which column; ``file_date`` comes from the file's name. Lines with
    another number of fields than the header, and all lines of a file without
    one, are rejected with the file's name.
    """
    name = F.col("_metadata.file_name")
    lines = (spark.read.option("pathGlobFilter", "*.csv").text(folder)
             .where(name.between(f"{as_date(first)}.csv", f"{as_date(last)}.csv") & (F.col("value") != ""))
             .select(name.alias("file_name"), F.col("value").alias("line"), F.split("value", sep, -1).alias("_fields")))
    is_header = F.array_contains("_fields", C.TRANSACTION_ID)
    headers = lines.where(is_header).select("file_name", F.col("_fields").alias("_names")).distinct()
    rows = lines.where(~is_header).join(headers, "file_name", "left")
    fits = F.coalesce(F.size("_names") == F.size("_fields"), F.lit(False))
    fields = [_typed(F.get("_fields", F.array_position("_names", f.name).cast("int") - 1), f.dataType).alias(f.name)
              for f in TRANSACTION_SCHEMA.fields if f.name != C.FILE_DATE]
    day = F.to_date(F.substring_index("file_name", ".", 1)).alias(C.FILE_DATE)
    return rows.where(fits).select(*fields, day), rows.where(~fits).select("file_name", "line")


def earliest_delivery(df: DataFrame) -> DataFrame:
    """One row per TRANSACTION_ID: the copy with the earliest ``file_date``.

    Copies of a transaction agree in every column but ``file_date``; the
    aggregate is computed map-side first (``min_by`` is partial), so repeated
    ids never gather before the shuffle.
    """
    others = [c for c in df.columns if c != C.TRANSACTION_ID]
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(C.FILE_DATE))
    return (df.groupBy(C.TRANSACTION_ID)
            .agg(picked.alias("_row"), F.count(F.lit(1)).alias("deliveries"))
            .select(C.TRANSACTION_ID, *[F.col(f"_row.{c}").alias(c) for c in others], "deliveries"))


def write_history(delivered: DataFrame, path: str, first: dt.date | str, last: dt.date | str) -> None:
    """Write a range's files into the history table, in place of what it held of these dates.

    Each date keeps its own rows, one for each transaction, with every numeric
    -1 made 0; nulls stay. A transaction of several files is stored under each
    of their dates, so that any of them can be loaded again on its own, in any
    order; :func:`read_history` takes it from the earliest.
    """
    spark = delivered.sparkSession
    rows = replace_missing(delivered.select(*C.TRANSACTION_COLUMNS).dropDuplicates([C.FILE_DATE, C.TRANSACTION_ID]))
    emptied = []
    if path_exists(spark, path):
        stored = in_file_range(read_back(spark, path, rows, [C.FILE_DATE]), first, last)
        emptied = [row[0] for row in stored.select(C.FILE_DATE).distinct()
                   .join(delivered.select(C.FILE_DATE), C.FILE_DATE, "left_anti").collect()]
    (clustered_by_date(rows, C.FILE_DATE, C.TRANSACTION_ID)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(C.FILE_DATE).parquet(path))
    for day in emptied:  # at most one for each date of the range
        rows.where("false").drop(C.FILE_DATE).write.mode("overwrite").parquet(f"{path}/{C.FILE_DATE}={day:%Y-%m-%d}")


def read_history(spark: SparkSession, path: str, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """One row for each transaction in the history of a range of dates, from the earliest of them."""
    schema = T.StructType([*(f for f in TRANSACTION_SCHEMA.fields if f.name != C.FILE_DATE), TRANSACTION_SCHEMA[C.FILE_DATE]])
    stored = in_file_range(spark.read.schema(schema).parquet(path), first, last)
    return earliest_delivery(stored).select(*C.TRANSACTION_COLUMNS)
