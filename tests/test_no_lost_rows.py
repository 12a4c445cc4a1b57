"""Every request is either valid or rejected, unlabelled rows are scored, and reruns leave nothing old behind."""

import datetime as dt
import json

import pytest

from riskwatch import columns as C
from riskwatch.operators.messages import parse_requests
from riskwatch.sources.archive import archive_rows, write_feedback


def request(**data):
    """A made-up request message."""
    return json.dumps({"request_id": "r", "data": {f: 1 for f in C.FEATURES} | {"TRANSACTION_ID": 7} | data})


def test_each_request_is_valid_or_rejected(spark):
    values = [request(), request(TX_AMOUNT="NaN"), request(TX_AMOUNT=None), request(TX_FRAUD=1.0, sent_request_at=1.7e9), "{"]
    topic = spark.createDataFrame(
        [(i, dt.datetime(2025, 1, 1), None, value.encode()) for i, value in enumerate(values)],
        "offset long, timestamp timestamp, key binary, value binary")
    valid, rejected = parse_requests(topic)
    assert {row.offset: row.reason for row in rejected.collect()} == {1: "missing_feature", 2: "missing_feature", 4: "invalid_json"}
    assert [(row.offset, row.TX_FRAUD, row.sent_request_at) for row in valid.orderBy("offset").collect()] == [
        (0, None, None), (3, 1, 1_700_000_000)]


def test_a_day_promoted_again_holds_only_its_new_rows(spark, scratch):
    rows = spark.createDataFrame([(dt.date(2025, 4, 20), 1), (dt.date(2025, 4, 20), 2)], "feedback_date date, TRANSACTION_ID long")
    for day in (20, 21):
        write_feedback(rows, f"{scratch}/feedback", dt.date(2025, 4, day))
    write_feedback(rows.limit(0), f"{scratch}/feedback", dt.date(2025, 4, 20))
    found = spark.read.schema("TRANSACTION_ID long, feedback_date date").parquet(f"{scratch}/feedback")
    assert {row.feedback_date.day for row in found.collect()} == {21}


def test_a_damaged_archive_file_is_named(spark):
    files = [("results/2025-04-01/run-a.json", '[{"request_id": "r", "prediction": 1}]'), ("results/empty/b.json", " \n"), ("c.json", "[]")]
    columns = "archive_path string, content string"
    assert [row.request_id for row in archive_rows(spark.createDataFrame(files, columns)).collect()] == ["r"]
    cut = [*files, ("results/2025-04-02/run-cut.json", '[{"request_id": "r", "pre')]  # cut off for this test
    with pytest.raises(Exception, match="run-cut.json"):
        archive_rows(spark.createDataFrame(cut, columns)).collect()
