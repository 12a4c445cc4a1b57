"""The daily result archive and the feedback table.

Archived result files are JSON arrays of replay rows, each with its
request_id and recorded prediction, filed under ``results/YYYY-MM-DD/``.
A file's array is parsed in one task (a JSON array is not splittable); new
results are archived as date-partitioned Parquet by
:func:`riskwatch.plans.messages.archive_daily_results`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwatch.session import table_path

ARCHIVE_ELEMENT = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("TRANSACTION_ID", T.LongType()),
    T.StructField("TX_FRAUD", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
])


def read_archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived files as rows of (archive_path, content)."""
    return spark.read.parquet(table_path(tables_dir, "result_archive"))


def archive_rows(files: DataFrame) -> DataFrame:
    """One row per array element, repeats kept; files of at most one character skipped.

    A file that is no JSON array is an error that names it, rather than a day
    with too few results.
    """
    usable = files.where(F.length("content") > 1)
    damaged = F.raise_error(F.concat(F.lit("no JSON array in archive file "), F.coalesce("archive_path", F.lit("without a path"))))
    blank = F.col("content").rlike(r"^\s*$")
    elements = F.coalesce(F.from_json(F.col("content"), T.ArrayType(ARCHIVE_ELEMENT)),
                          F.when(~blank, damaged.cast(T.ArrayType(ARCHIVE_ELEMENT))))
    day = F.regexp_extract(F.col("archive_path"), r"(\d{4}-\d{2}-\d{2})", 1)
    return (usable.select("archive_path", F.explode(elements).alias("e"))
            .select("archive_path",
                    F.when(day != "", F.try_to_date(day, "yyyy-MM-dd")).alias("archive_date"),
                    F.col("e.request_id").alias("request_id"),
                    F.col("e.TRANSACTION_ID").alias("TRANSACTION_ID"),
                    F.col("e.TX_FRAUD").cast("int").alias("TX_FRAUD"),
                    F.col("e.prediction").alias("prediction")))


def write_feedback(rows: DataFrame, path: str, day: dt.date) -> None:
    """Write one day's feedback rows as that day's partition, which then holds nothing else, even if there are none."""
    rows.drop("feedback_date").write.mode("overwrite").parquet(f"{path}/feedback_date={day:%Y-%m-%d}")
