"""Worked cases on small rows built here, odd rows included.

Every transaction, message and run below is made up for the test.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwatch import columns as C
from riskwatch.functions.missing import replace_missing
from riskwatch.functions.time import epoch_ceiling, utc_hour, utc_weekday
from riskwatch.operators import features as feat
from riskwatch.operators import messages as msg
from riskwatch.operators import replay as rp
from riskwatch.operators.transactions import quarantine, unique_transactions

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2025, 4, 1)


def preds_frame(spark, rows):
    schema = "TRANSACTION_ID long, pred double, run_name string"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- replay set


# ---------------------------------------------------------------- ordinals


# ---------------------------------------------------------------- messages

def request_topic(spark, texts, key="run-a"):
    base = dt.datetime(2025, 4, 20, 10, 0, 0)
    rows = [(i, 0, base + dt.timedelta(seconds=i), key.encode(), None if t is None else t.encode())
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, C.TOPIC_SCHEMA)


def feature_values(k):
    return {f: (float(k % 2) if f in C.INT_FEATURES else float(k) + 0.25) for f in C.FEATURES}


def test_replay_messages_parse_back_exactly(spark):
    replay = spark.createDataFrame([(11, 1.0, 0), (12, 0.0, 1), (13, 0.0, 2)],
                                   "TRANSACTION_ID long, pred double, replay_order int")
    features = spark.createDataFrame(
        [Row(TRANSACTION_ID=i, **feature_values(i)) for i in (11, 12)],
        T.StructType([T.StructField(C.TRANSACTION_ID, T.LongType())]
                     + [T.StructField(f, C.feature_type(f) if f not in C.INT_FEATURES else T.DoubleType())
                        for f in C.FEATURES]))
    features = features.select(C.TRANSACTION_ID, *[F.col(f).cast(C.feature_type(f)).alias(f) for f in C.FEATURES])
    labels = spark.createDataFrame([(11, 1), (12, 0), (13, 0)], "TRANSACTION_ID long, TX_FRAUD int")
    start = int(dt.datetime(2025, 4, 20, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 400_000
    reqs = rp.request_rows(replay, features, labels, "run-a", start, interval_seconds=0.5)
    got = {r.TRANSACTION_ID: r for r in reqs.collect()}
    assert [got[i].is_last_message for i in (11, 12, 13)] == [False, False, True]
    sent = [got[i].sent_request_at for i in (11, 12, 13)]
    assert sent == sorted(sent)
    assert sent[0] == start // 1_000_000 + 1
    assert len({r.request_id for r in got.values()}) == 3
    # 13 has no features: its message is sent but the scorer rejects it.
    topic = rp.topic_messages(reqs, "run-a")
    valid, rejects = msg.parse_requests(topic)
    parsed = {r.TRANSACTION_ID: r for r in valid.collect()}
    assert set(parsed) == {11, 12}
    assert [r.reason for r in rejects.collect()] == ["missing_feature"]
    for i in (11, 12):
        p, s = parsed[i], got[i]
        assert p.request_id == s.request_id and p.TX_FRAUD == s.TX_FRAUD
        assert p.prediction == s.prediction and p.sent_request_at == s.sent_request_at
        assert p.is_last_message == s.is_last_message and p.run_tag == "run-a"
        for f, v in feature_values(i).items():
            assert p[f] == (int(v) if f in C.INT_FEATURES else v)


def test_request_ids_are_stable_and_distinct(spark):
    df = spark.createDataFrame([("a", 1), ("a", 12), ("a:1", 2), ("a", -1), ("a:", 1)],
                               "run string, TRANSACTION_ID long")
    ids = [df.where(F.col("run") == r).select(rp.request_id(r)).collect() for r in ("a", "a:1", "a:")]
    flat = [x[0] for group in ids for x in group]
    assert len(flat) == len(set(flat)) == 5
    again = df.where(F.col("run") == "a").select(rp.request_id("a")).collect()
    assert [x[0] for x in again] == [x[0] for x in ids[0]]


def test_request_parsing_routes_bad_messages(spark):
    # Messages made up for the test, including deliberately broken JSON.
    good = json.dumps({"request_id": "r1", "data": {**feature_values(1), "TRANSACTION_ID": 1, "TX_FRAUD": 0}})
    no_feature = json.dumps({"request_id": "r2", "data": {"TX_AMOUNT": 1.0}})
    no_id = json.dumps({"data": feature_values(3)})
    texts = [good, no_feature, no_id, "{not json", "[1, 2]", None]
    valid, rejects = msg.parse_requests(request_topic(spark, texts))
    assert [r.request_id for r in valid.collect()] == ["r1"]
    reasons = {r.offset: r.reason for r in rejects.collect()}
    assert reasons == {1: "missing_feature", 2: "invalid_json", 3: "invalid_json", 4: "invalid_json",
                       5: "invalid_json"}


def test_response_verdicts(spark):
    # Verdict messages made up for the test; the last one is deliberately broken.
    texts = [json.dumps({"request_id": "a", "fraud": "True"}),
             json.dumps({"request_id": "b", "fraud": "False"}),
             json.dumps({"request_id": "c", "fraud": "yes"}),
             json.dumps({"request_id": "d", "fraud": None}),
             json.dumps({"request_id": "e"}),
             "{broken"]
    got = {r.request_id: r.verdict for r in msg.parse_responses(request_topic(spark, texts)).collect()}
    assert got == {"a": 1, "b": 0, "c": 0, "d": None}


def test_verdict_message_text(spark):
    df = spark.createDataFrame([Row(request_id="a", sent_request_at=5, is_last_message=True, prediction=1.0,
                                    **feature_values(2))])
    df = df.select("request_id", "sent_request_at", "is_last_message", "prediction",
                   *[F.col(f).cast(C.feature_type(f)).alias(f) for f in C.FEATURES])
    full = json.loads(df.select(msg.encode_response(df)).first()[0])
    assert full["fraud"] == "True" and full["data"]["prediction"] == 1.0
    assert list(full["data"])[:15] == C.FEATURES
    short = json.loads(df.select(msg.encode_response(df, include_data=False)).first()[0])
    assert short == {"request_id": "a", "fraud": "True"}


# ---------------------------------------------------------------- evaluation


# ---------------------------------------------------------------- time

def test_epoch_ceiling_rounds_up_only_fractions(spark):
    df = spark.createDataFrame([(0,), (1,), (999_999,), (1_000_000,), (-1,), (-1_000_000,)], "m long")
    got = [r[0] for r in df.select(epoch_ceiling(F.timestamp_micros("m"))).collect()]
    assert got == [0, 1, 1, 1, 0, -1]


def test_calendar_flags_in_utc(spark):
    # 2025-04-05 is a Saturday.
    times = [dt.datetime(2025, 4, 4, 6, 59), dt.datetime(2025, 4, 4, 7, 0), dt.datetime(2025, 4, 5, 23, 0),
             dt.datetime(2025, 4, 6, 0, 0), dt.datetime(2025, 4, 7, 0, 0)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "TRANSACTION_ID long, TX_DATETIME timestamp")
    got = [(r.TX_DURING_WEEKEND, r.TX_DURING_NIGHT) for r in
           feat.calendar_flags(df).orderBy(C.TRANSACTION_ID).collect()]
    assert got == [(0, 1), (0, 0), (1, 0), (1, 1), (0, 1)]
    hours = df.select(utc_hour(C.TX_DATETIME), utc_weekday(C.TX_DATETIME)).collect()
    assert [tuple(h) for h in hours] == [(t.hour, t.weekday()) for t in times]


# ---------------------------------------------------------------- window features

def brute_force_windows(rows, delay_days=7, windows=(1, 7, 30)):
    out = {}
    for tid, t, cust, term, amount, fraud in rows:
        feats = {}
        for n in windows:
            mine = [r for r in rows if r[2] == cust and t - n * DAY < r[1] <= t]
            feats[C.customer_count(n)] = float(len(mine))
            feats[C.customer_mean(n)] = sum(r[4] for r in mine) / len(mine)
            end = t - delay_days * DAY
            theirs = [r for r in rows if term not in (None, -1) and r[3] == term and end - n * DAY < r[1] <= end]
            feats[C.terminal_count(n)] = float(len(theirs))
            feats[C.terminal_risk(n)] = (sum(r[5] for r in theirs) / len(theirs)) if theirs else 0.0
        out[tid] = feats
    return out


def test_window_features_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for tid in range(400):
        cust = 0 if tid < 200 else rnd.randrange(1, 6)  # customer 0 holds half the rows
        term = rnd.choice([None, -1, 1, 2, 3])
        t = T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 45))
        rows.append((tid, t, cust, term, round(rnd.uniform(1, 200), 2), rnd.random() < 0.2))
    # Rows at the same instant and exactly on window edges.
    edge = T0 + 20 * DAY
    rows += [(1000, edge, 0, 1, 10.0, 1), (1001, edge, 0, 1, 20.0, 0), (1002, edge - DAY, 0, 1, 30.0, 1),
             (1003, edge - 7 * DAY, 0, 1, 40.0, 0), (1004, edge + 7 * DAY, 0, 1, 50.0, 0),
             (1005, edge + 8 * DAY, 0, 1, 60.0, 1)]
    rows = [(a, b, c, d, e, int(f)) for a, b, c, d, e, f in rows]
    df = spark.createDataFrame(rows, "TRANSACTION_ID long, TX_DATETIME timestamp, CUSTOMER_ID long, "
                                     "TERMINAL_ID long, TX_AMOUNT double, TX_FRAUD int")
    # The hot customer's rows span several ranges.
    got = {r.TRANSACTION_ID: r.asDict() for r in feat.window_features(df, ranges=5).collect()}
    want = brute_force_windows(rows)
    assert set(got) == set(want)
    for tid, feats in want.items():
        for name, v in feats.items():
            assert got[tid][name] == pytest.approx(v, rel=1e-12, abs=1e-12), (tid, name)


def test_labels_inside_the_delay_never_change_a_feature(spark):
    t = T0 + 30 * DAY
    base = [(1, t, 1, 9, 10.0, 0), (2, t - 3 * DAY, 2, 9, 10.0, 0), (3, t - 10 * DAY, 3, 9, 10.0, 1)]
    schema = "TRANSACTION_ID long, TX_DATETIME timestamp, CUSTOMER_ID long, TERMINAL_ID long, " \
             "TX_AMOUNT double, TX_FRAUD int"
    flipped = [r if r[0] != 2 else (2, t - 3 * DAY, 2, 9, 10.0, 1) for r in base]
    a = feat.window_features(spark.createDataFrame(base, schema)).where("TRANSACTION_ID = 1").first()
    b = feat.window_features(spark.createDataFrame(flipped, schema)).where("TRANSACTION_ID = 1").first()
    assert a == b
    assert a[C.terminal_risk(7)] == 1.0


# ---------------------------------------------------------------- cleaning

def tx_rows(spark, rows):
    schema = ("TRANSACTION_ID long, TX_DATETIME timestamp, CUSTOMER_ID long, TERMINAL_ID long, "
              "TX_AMOUNT double, TX_TIME_SECONDS long, TX_TIME_DAYS long, TX_FRAUD int, "
              "TX_FRAUD_SCENARIO int, file_date date")
    return spark.createDataFrame(rows, schema)


def test_quarantine_reasons_and_clean_rows(spark):
    d = dt.date(2025, 4, 1)
    ok = (1, T0, 1, 1, 5.0, 0, 0, 0, 0, d)
    rows = [ok, ok, ok,
            (2, None, 1, 1, 5.0, 0, 0, 0, 0, d),
            (3, T0, 1, None, 5.0, 0, 0, 0, 0, d),
            (4, T0, 1, -1, -1.0, -1, 0, 0, 0, d)]
    clean, bad = quarantine(tx_rows(spark, rows))
    assert sorted(r.TRANSACTION_ID for r in clean.collect()) == [1, 4]
    got = {(r.TRANSACTION_ID, r.reason): r.copies for r in bad.collect()}
    assert got == {(1, "repeated"): 2, (2, "null_datetime"): 1, (3, "null_terminal"): 1}


def test_replace_missing_marker(spark):
    df = spark.createDataFrame([(-1, -1.0, "-1", None), (2, 3.5, "x", -1)], "a long, b double, c string, d int")
    got = [tuple(r) for r in replace_missing(df).collect()]
    assert got == [(0, 0.0, "-1", None), (2, 3.5, "x", 0)]
    assert replace_missing(df).schema == df.schema


def test_unique_transactions_collapses_copies(spark):
    d1, d2 = dt.date(2025, 4, 1), dt.date(2025, 4, 2)
    rows = [(1, T0, 1, 1, 5.0, 0, 0, 0, 0, d1), (1, T0, 1, 1, 5.0, 0, 0, 0, 0, d2),
            (2, T0, 2, 2, 6.0, 0, 0, 1, 1, d1)]
    got = unique_transactions(tx_rows(spark, rows), [C.TX_FRAUD]).orderBy(C.TRANSACTION_ID).collect()
    assert [tuple(r) for r in got] == [(1, 0), (2, 1)]
