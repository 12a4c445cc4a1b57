"""Which messages count as requests and verdicts. The broken ones are made up for the test."""

import datetime as dt
import json

import pytest

from riskwatch import columns as C
from riskwatch.operators import messages as msg

DATA = dict.fromkeys(C.FEATURES, 1.5)


def _topic(spark, *texts):
    at = dt.datetime(2025, 4, 1)
    return spark.createDataFrame([(i, 0, at, None, bytearray(t, "utf-8")) for i, t in enumerate(texts)], C.TOPIC_SCHEMA)


def _request(request_id="a", **changes):
    return json.dumps({"request_id": request_id, "data": DATA | changes})


@pytest.mark.parametrize(("text", "reason"), [
    (_request(), None),
    (_request(TX_FRAUD=1.0, sent_request_at=1.7e9), None),
    (_request(sent_request_at="soon", other=[1]), None),
    (_request(5), "invalid_json"),
    (_request({"id": "a"}), "invalid_json"),
    (_request(None), "invalid_json"),
    (_request() + " and more", "invalid_json"),
    (_request() + "}", "invalid_json"),
    (_request() + "," + _request(), "invalid_json"),
    (_request() + '],"x":[1', "invalid_json"),
    (_request() + '],"all":[' + _request(), "invalid_json"),
    (_request() + '],"end":true,"x":[' + _request(), "invalid_json"),
    (_request()[:-9], "invalid_json"),
    ("[" + _request() + "]", "invalid_json"),
    ("", "invalid_json"),
    (_request(TX_AMOUNT="NaN"), "missing_feature"),
    (_request(TX_AMOUNT="Infinity"), "missing_feature"),
    (_request(TX_AMOUNT="much"), "missing_feature"),
    (_request(TX_AMOUNT=None), "missing_feature"),
])
def test_every_message_is_valid_or_rejected_with_its_reason(spark, text, reason):
    valid, rejects = msg.parse_requests(_topic(spark, text))
    assert [r.request_id for r in valid.collect()] == ([] if reason else ["a"])
    assert [(r.raw, r.reason) for r in rejects.collect()] == ([(text, reason)] if reason else [])


def test_verdicts(spark):
    texts = ['{"request_id":"a","fraud":"True"}', '{"request_id":"b","fraud":"true"}', '{"request_id":"c","fraud":true}',
             '{"request_id":"d","fraud":null}', '{"request_id":"e"}', '{"request_id":"f","fraud":"True"} x',
             '{"request_id":"h","fraud":"True"}],"x":[1',
             '{"request_id":"g","fraud":"True","data":{"sent_request_at":1.7e9}}']
    got = {r.request_id: (r.verdict, r.sent_request_at) for r in msg.parse_responses(_topic(spark, *texts)).collect()}
    assert got == {"a": (1, None), "b": (0, None), "c": (0, None), "d": (None, None), "g": (1, 1_700_000_000)}
