"""The delayed split equals a day-by-day statement of its rules.

Random small histories (repeated customers, null customers, frauds on any
day) and random period lengths; the expected split is computed row by row
in plain Python.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskwatch.operators.split import delayed_split

ORIGIN = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
SCHEMA = "TRANSACTION_ID long, CUSTOMER_ID long, TX_DATETIME timestamp, TX_TIME_DAYS int, TX_FRAUD int"

row = st.tuples(st.one_of(st.none(), st.integers(0, 5)),  # customer
                st.integers(0, 24),                        # day
                st.integers(0, 86_399),                    # second of the day
                st.integers(0, 1))                         # fraud


def expected(rows, start_day, d_train, d_delay, d_test):
    lo = ORIGIN + dt.timedelta(days=start_day)
    hi = lo + dt.timedelta(days=d_train)
    in_train = {r[0] for r in rows if lo <= r[2] < hi}
    if not in_train:
        return {}
    d0 = min(r[3] for r in rows if r[0] in in_train)
    first_test = d0 + d_train + d_delay
    blocked = {}
    for tid, cust, _, day, fraud in rows:
        if fraud != 1:
            continue
        if tid in in_train:
            since = first_test
        elif d0 + d_train - 1 <= day <= d0 + d_train + d_test - 2:
            since = day + d_delay + 1
        else:
            continue
        blocked[cust] = min(blocked.get(cust, since), since)
    out = {tid: "train" for tid in in_train}
    for tid, cust, _, day, _ in rows:
        if first_test <= day < first_test + d_test:
            if cust is not None and cust in blocked and blocked[cust] <= day:
                continue
            out[tid] = "test"
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=st.lists(row, max_size=40), start_day=st.integers(0, 6), d_train=st.integers(1, 5),
       d_delay=st.integers(0, 4), d_test=st.integers(1, 5))
def test_delayed_split_matches_the_rules(spark, history, start_day, d_train, d_delay, d_test):
    rows = [(i, cust, ORIGIN + dt.timedelta(days=day, seconds=sec), day, fraud)
            for i, (cust, day, sec, fraud) in enumerate(history)]
    df = spark.createDataFrame(rows, SCHEMA)
    start = ORIGIN + dt.timedelta(days=start_day)
    got = {r.TRANSACTION_ID: r.split for r in delayed_split(df, start, d_train, d_delay, d_test).collect()}
    assert got == expected(rows, start_day, d_train, d_delay, d_test)
