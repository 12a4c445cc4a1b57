"""Request and verdict topics.

A topic has Kafka's column layout: ``offset, partition, timestamp, key,
value`` with binary ``key`` and ``value``. Deployments read it from Kafka
(``format("kafka")``); a topic can also be kept as Parquet files in a folder,
which is how recorded topics are stored and replayed. Both give the same
DataFrame, batch or streaming.
"""

from __future__ import annotations

import os
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskwatch.columns import TOPIC_SCHEMA
from riskwatch.session import table_path

SEGMENTS_PER_TASK = 20


def read_topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A recorded topic as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      latest_first: bool = False) -> DataFrame:
    """A topic kept as Parquet files, read as a stream.

    ``path`` is a folder of segment files, or one ``.parquet`` file (then its
    folder is watched with a file-name filter). Each micro-batch takes at most
    ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if latest_first:
        reader = reader.option("latestFirst", True)
    return parquet_stream(reader, path)


def parquet_stream(reader: DataStreamReader, path: str) -> DataFrame:
    """The Parquet files of a folder, or one ``.parquet`` file of it, as a stream."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if local.endswith(".parquet") and os.path.isfile(local):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a stream (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select("offset", "partition", "timestamp", "key", "value")


def _files_of(spark: SparkSession, folder: str) -> list:
    """(path, modification time) of the Parquet files directly in a folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [(st.getPath(), st.getModificationTime()) for st in fs.listStatus(path)
            if st.isFile() and st.getPath().getName().endswith(".parquet")]


def next_offset(spark: SparkSession, folder: str) -> int:
    """The offset the next message published to a topic folder gets."""
    if not _files_of(spark, folder):
        return 0
    top = spark.read.schema(TOPIC_SCHEMA).parquet(folder).agg(F.max("offset")).first()[0]
    return 0 if top is None else int(top) + 1


def publish_topic(spark: SparkSession, messages: DataFrame, folder: str,
                  max_rows_per_file: int | None = None) -> None:
    """Append messages in Kafka's layout to a topic folder, as offset-ordered segments.

    The rows are range-partitioned and sorted by offset and written with at
    most ``max_rows_per_file`` rows per file. The new files then get
    increasing modification times in offset order, after every file already
    in the folder, because a file stream takes new files oldest first: with
    ``maxFilesPerTrigger=1`` each micro-batch is then one segment, so a batch
    never holds more than ``max_rows_per_file`` messages and batches follow
    the offsets.
    """
    before = {str(p) for p, _ in _files_of(spark, folder)}
    newest = max((t for _, t in _files_of(spark, folder)), default=0)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if max_rows_per_file:
        # Only a task's last segment may fall short of the cap, so each task writes many.
        rows = messages.count()
        parts = max(1, min(rows // (SEGMENTS_PER_TASK * int(max_rows_per_file)), 4 * spark.sparkContext.defaultParallelism))
    writer = (messages.select(*[f.name for f in TOPIC_SCHEMA.fields])
              .repartitionByRange(parts, "offset").sortWithinPartitions("offset").write.mode("append"))
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    writer.parquet(folder)
    added = sorted((p for p, _ in _files_of(spark, folder) if str(p) not in before),
                   key=lambda p: _segment_order(p.getName()))
    if not added:
        return
    fs = added[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = max(newest + 1000, int(time.time() * 1000) - 10 * len(added))
    for i, p in enumerate(added):
        fs.setTimes(p, base + 10 * i, -1)


def _segment_order(name: str) -> tuple:
    """Order of a written part file: task partition, then file number within the task."""
    m = re.match(r"part-(\d+)-.*-c(\d+)", name)
    return (int(m.group(1)), int(m.group(2))) if m else (1 << 62, 0)
