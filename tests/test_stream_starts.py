"""A scoring stream starts where it is told to, keeps to its batch size and follows the offsets."""

import datetime as dt
import json
import random

import pytest

from riskwatch import columns as C
from riskwatch.sources.topics import publish_topic


def _publish(spark, folder, offsets, most=None):
    """Made-up requests with these offsets."""
    at = dt.datetime(2025, 4, 2, tzinfo=dt.timezone.utc)
    rows = [(i, 0, at + dt.timedelta(seconds=i), b"run", json.dumps(
        {"request_id": f"r{i}", "data": dict.fromkeys(C.FEATURES, 1.0) | {"TRANSACTION_ID": i}}).encode()) for i in offsets]
    publish_topic(spark, spark.createDataFrame(rows, C.TOPIC_SCHEMA), folder, max_rows_per_file=most)


def test_segments_are_filled_to_their_cap(spark, scratch):
    _publish(spark, f"{scratch}/topic", range(4000), most=100)
    sizes = [row["count"] for row in spark.read.parquet(f"{scratch}/topic").groupBy("_metadata.file_name").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 100 and len(sizes) <= 42
