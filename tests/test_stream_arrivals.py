"""Transactions are scored from what had arrived with or before their own file."""

import datetime as dt
import random

import pytest

from riskwatch import columns as C
from riskwatch.operators import features as feat

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _made_up_deliveries():
    """Rows of daily files over 14 days: late ones, copies in later files, missing times and markers."""
    rnd, rows = random.Random(3), []
    for i in range(240):
        at = START + dt.timedelta(minutes=rnd.randrange(0, 12 * 24 * 60, 30))
        late = rnd.choice([0, 0, 0, 1, 2, -1])  # some files are dated before their rows
        amount = -1.0 if i % 40 == 7 else rnd.randrange(100, 9000) / 100
        row = (i, None if i % 50 == 9 else at, rnd.choice([1, 1, 1, 2, 3]), rnd.choice([None, -1, 5, 5, 5, 6]), amount,
               0, 0, int(rnd.random() < 0.3), 0)
        day = at.date() + dt.timedelta(days=late)
        rows += [(*row, day)] * rnd.choice([1, 1, 2])
        if i % 10 == 0:
            rows.append((i, START, 2, 6, 99.0, 0, 0, 1, 0, day + dt.timedelta(days=1)))  # changed later: must not count
    return rows


def _expected(rows):
    firsts = {}
    for row in sorted(rows, key=lambda row: row[-1]):
        firsts.setdefault(row[0], row)
    timed = [(i, at, customer, terminal, 0.0 if amount == -1 else amount, fraud, day)
             for i, at, customer, terminal, amount, _, _, fraud, _, day in firsts.values() if at]
    out = {}
    for i, at, customer, terminal, amount, _, day in timed:
        known = [row for row in timed if row[-1] <= day]
        values = [day, amount, int(at.weekday() >= 5), int(at.hour <= 6)]
        for n in (1, 7, 30):
            paid = [row[4] for row in known if row[2] == customer and at - dt.timedelta(days=n) < row[1] <= at]
            values += [len(paid), pytest.approx(sum(paid) / len(paid))]
        end = at - dt.timedelta(days=2)
        for n in (1, 7, 30):
            frauds = [row[5] for row in known
                      if terminal in (5, 6) and row[3] == terminal and end - dt.timedelta(days=n) < row[1] <= end]
            values += [len(frauds), pytest.approx(sum(frauds) / len(frauds) if frauds else 0.0)]
        out[i] = values
    return out


def _found(verdicts):
    rows = verdicts.collect()
    assert all(0 <= row.fraud_probability <= 1 and row.prediction == float(row.fraud_probability > 0.5) for row in rows)
    found = {row[C.TRANSACTION_ID]: [row.arrived_on, *(row[name] for name in C.FEATURES)] for row in rows}
    assert len(found) == len(rows)
    return found


def test_a_payment_delivered_a_day_late_does_not_reach_the_day_before(spark):
    day = dt.date(2025, 3, 3)
    rows = [(1, START + dt.timedelta(hours=9), 1, 5, 10.0, 0, day + dt.timedelta(days=1)),
            (2, START + dt.timedelta(hours=11), 1, 5, 20.0, 0, day)]
    frame = spark.createDataFrame(rows, "TRANSACTION_ID long, TX_DATETIME timestamp, CUSTOMER_ID long, TERMINAL_ID long, "
                                        "TX_AMOUNT double, TX_FRAUD int, day date")
    found = {row[0]: (row[C.customer_count(1)], row[C.customer_mean(1)])
             for row in feat.transaction_features(frame, arrived_col="day").collect()}
    assert found == {1: (1, 10), 2: (1, 20)}


def test_marked_rows_get_features_from_all_and_keep_their_arrival(spark):
    day = dt.date(2025, 3, 3)
    rows = [(i, START + dt.timedelta(hours=i), 1, 5, 10.0 * i, 0, day, i == 3) for i in (1, 2, 3)]
    frame = spark.createDataFrame(rows, "TRANSACTION_ID long, TX_DATETIME timestamp, CUSTOMER_ID long, TERMINAL_ID long, "
                                        "TX_AMOUNT double, TX_FRAUD int, day date, _target boolean")
    found = feat.transaction_features(frame, arrived_col="day").collect()
    assert [(row[0], row["day"], row[C.customer_count(1)], row[C.customer_mean(1)]) for row in found] == [(3, day, 3, 20)]
