"""The fifteen model features of a transaction.

* Calendar flags: weekend (Saturday or Sunday) and night (hour 0 to 6), in UTC.
* Customer windows: count and mean amount of the customer's transactions in
  ``(t - n days, t]`` for n in 1, 7 and 30, the row itself and every row at
  the same instant included.
* Terminal risk: count and fraud rate of the terminal's transactions in
  ``(t - delay - n days, t - delay]``; a label newer than ``t - delay`` never
  reaches a feature at ``t``. Rows without a terminal (null or -1) get 0.

Both window families come from one pass of
:func:`riskwatch.operators.windows.trailing_totals` keyed by (id, kind), which
deals out equal numbers of rows, so a hot card or terminal never lands in a
single task.
Amounts are summed as whole cents (exact integers) and divided once.

Where transactions arrive late, a feature can be limited to what had arrived
when its own row did: from the totals over all rows, a second pass subtracts
those of the rows that were still missing on the day of arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.functions.time import MICROS_PER_DAY, micros, utc_hour, utc_weekday
from riskwatch.operators.windows import trailing_totals
from riskwatch.session import read_back, run_dir

CUSTOMER_KIND = 0
TERMINAL_KIND = 1
TARGET = "_target"


def calendar_flags(df: DataFrame, last_night_hour: int = 6, time_col: str = C.TX_DATETIME) -> DataFrame:
    """Add TX_DURING_WEEKEND and TX_DURING_NIGHT (ints) from a UTC timestamp."""
    return df.withColumns({
        "TX_DURING_WEEKEND": F.when(utc_weekday(time_col) >= 5, 1).otherwise(0).cast("int"),
        "TX_DURING_NIGHT": F.when(utc_hour(time_col) <= last_night_hour, 1).otherwise(0).cast("int"),
    })


def _key(column: str):
    """A card or terminal as a key; rows without one share the smallest number."""
    return F.coalesce(F.col(column).cast("long"), F.lit(-2**63).cast("long"))


def _history_points(tx: DataFrame, delay_days: int, customers: bool, terminals: bool, kept: Sequence[str],
                    arrived_col: str | None) -> DataFrame:
    """Rows keyed by (kind, key) with weights and the end of their windows, null for rows that only serve as history.

    The columns ``kept`` go with the customer's row.
    """
    t = micros(C.TX_DATETIME)
    target = F.col(TARGET) if TARGET in tx.columns else F.lit(True)
    has_terminal = F.col(C.TERMINAL_ID).isNotNull() & (F.col(C.TERMINAL_ID) != -1)

    def point(kind: int, key_col: str, end: Column, value: Column) -> Column:
        own = [(F.col(name) if kind == CUSTOMER_KIND else F.lit(None).cast(tx.schema[name].dataType)).alias(name) for name in kept]
        return F.struct(F.lit(kind).alias("kind"), _key(key_col).alias("key"), F.when(target, end).alias("until"),
                        value.cast("long").alias("v"), *own)

    points = []
    if customers:
        points.append(point(CUSTOMER_KIND, C.CUSTOMER_ID, t, F.round(F.col(C.TX_AMOUNT) * 100)))
    if terminals:
        points.append(F.when(has_terminal, point(TERMINAL_KIND, C.TERMINAL_ID, t - delay_days * MICROS_PER_DAY, F.col(C.TX_FRAUD))))
    arrived = [F.unix_date(arrived_col).alias("arrived")] if arrived_col else []
    return (tx.select(C.TRANSACTION_ID, t.alias("t"), F.lit(1).cast("long").alias("n"), *arrived, F.explode(F.array(*points)).alias("_p"))
            .where(F.col("_p").isNotNull()).select(C.TRANSACTION_ID, "t", "n", *(["arrived"] if arrived_col else []), "_p.*"))


def _missing_on_arrival(points: DataFrame) -> DataFrame | None:
    """For each day, the points that arrived later, and the rows that arrived that day and may miss them.

    A row is missing on the days from its own, or the first on which a row
    with windows arrived, to that before its arrival. Rows on time are missing
    on none, so few rows are repeated. None if no row with windows arrived
    before others.
    """
    asking, happened = F.col("until").isNotNull(), F.floor(F.col("t") / MICROS_PER_DAY)
    first, last, ahead = points.agg(F.min(F.when(asking, F.col("arrived"))), F.max("arrived"),
                                    F.max(F.when(asking, happened - F.col("arrived")))).first()
    if first is None or last <= first:
        return None
    # files may be dated before their rows' own days, by ``ahead`` days at most
    since = F.greatest(happened - max(ahead, 0), F.lit(first)).cast("int")
    late = points.where(F.col("arrived") > since).withColumn("day", F.explode(F.sequence(since, F.col("arrived") - 1)))
    late = late.withColumn("until", F.lit(None).cast("long"))
    asked = points.where(asking).withColumns({"day": F.col("arrived"), "n": F.lit(0).cast("long"), "v": F.lit(0).cast("long")})
    return late.unionByName(asked.join(late.select("kind", "key", "day").distinct(), ["kind", "key", "day"], "left_semi"))


def window_features(tx: DataFrame, delay_days: int = 7, windows: Sequence[int] = C.WINDOW_DAYS,
                    customers: bool = True, terminals: bool = True,
                    ranges: int | None = None, arrived_col: str | None = None, kept: Sequence[str] = ()) -> DataFrame:
    """Customer and terminal window features, one row per transaction.

    ``tx`` holds one row per TRANSACTION_ID with a non-null TX_DATETIME,
    TX_AMOUNT with -1 already read as 0, CUSTOMER_ID, TERMINAL_ID and TX_FRAUD.
    With ``arrived_col``, a date, features count only rows that arrived no
    later than their own. The columns ``kept`` are passed on with customer windows.
    """
    points = _history_points(tx, delay_days, customers, terminals, kept, arrived_col)
    if arrived_col:  # read for the windows and for what they must leave out
        path = run_dir(tx.sparkSession, "window_points")
        points.write.parquet(path)
        points = read_back(tx.sparkSession, path, points)
    spans, id_ = [n * MICROS_PER_DAY for n in windows], C.TRANSACTION_ID
    totals = trailing_totals(points, id_, ["key", "kind"], "t", "until", ["n", "v"], spans, kept, ranges)
    missing = _missing_on_arrival(points) if arrived_col else None
    if missing is not None:
        less = trailing_totals(missing, id_, ["key", "kind", "day"], "t", "until", ["n", "v"], spans, ranges=ranges)
        less = less.where(" or ".join(f"n_{i} != 0" for i in range(len(spans))))

    def of_kind(kind: int, columns: Sequence[str] = ()) -> DataFrame:
        """Each row's totals for its customer or its terminal, without those that had not arrived."""
        prefix, names = "ct"[kind], [f"{w}_{i}" for w in "nv" for i in range(len(spans))]
        own = totals.where(F.col("kind") == kind).select(id_, *columns, *[F.col(name).alias(f"{prefix}{name}") for name in names])
        if missing is None:
            return own
        late = less.where(F.col("kind") == kind).select(id_, *[F.col(name).alias(f"_{name}") for name in names])
        return own.join(late, id_, "left").select(id_, *columns, *[
            (F.col(f"{prefix}{name}") - F.coalesce(f"_{name}", F.lit(0))).alias(f"{prefix}{name}") for name in names])

    if customers:
        gathered = of_kind(CUSTOMER_KIND, kept)
    else:  # rows lacking a terminal must still appear, with zero terminal features
        gathered = (tx.where(F.col(TARGET)) if TARGET in tx.columns else tx).select(id_)
    if terminals:
        gathered = gathered.join(of_kind(TERMINAL_KIND), id_, "left")

    out = [F.col(name) for name in (id_, *kept)]
    if customers:
        for i, n in enumerate(windows):
            count, cents = F.col(f"cn_{i}").cast("double"), F.col(f"cv_{i}").cast("double")
            out += [count.alias(C.customer_count(n)), (cents / count / F.lit(100.0)).alias(C.customer_mean(n))]
    if terminals:
        for i, n in enumerate(windows):
            count, frauds = (F.coalesce(f"t{w}_{i}", F.lit(0)).cast("double") for w in "nv")
            risk = F.when(count > 0, frauds / count).otherwise(F.lit(0.0))
            out += [count.alias(C.terminal_count(n)), risk.alias(C.terminal_risk(n))]
    return gathered.select(*out)


def feature_input(unique_tx: DataFrame) -> DataFrame:
    """Rows fit for features: a known time, TX_AMOUNT with -1 read as 0."""
    return (unique_tx.where(F.col(C.TX_DATETIME).isNotNull())
            .withColumn(C.TX_AMOUNT, F.when(F.col(C.TX_AMOUNT) == -1, F.lit(0.0)).otherwise(F.col(C.TX_AMOUNT))))


def history_for(tx: DataFrame, targets: DataFrame, reach_days: int) -> DataFrame:
    """The rows of ``tx`` that the features of the ``targets`` ids need.

    A feature at ``t`` reads rows no older than ``t - reach_days``, so only
    rows after the earliest target time minus the reach, up to the latest
    target time, take part; ``_target`` marks the targets. Featurizing one
    period then windows that period and its reach, not the whole history.
    The bounds are a one-row aggregate attached by broadcasting that row.
    """
    ids = targets.select(C.TRANSACTION_ID).distinct().withColumn(TARGET, F.lit(True))
    marked = (tx.join(ids, C.TRANSACTION_ID, "left")
              .withColumn(TARGET, F.coalesce(F.col(TARGET), F.lit(False))))
    t = micros(C.TX_DATETIME)
    bounds = marked.where(F.col(TARGET)).agg(F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    reach = reach_days * MICROS_PER_DAY
    kept = marked.crossJoin(F.broadcast(bounds)).where((t > F.col("_lo") - reach) & (t <= F.col("_hi")))
    return kept.drop("_lo", "_hi")


def transaction_features(unique_tx: DataFrame, delay_days: int = 7, last_night_hour: int = 6,
                         targets: DataFrame | None = None, arrived_col: str | None = None) -> DataFrame:
    """All fifteen features in vector order, one row per transaction with a time.

    With ``targets``, only the transactions whose ids it holds get features,
    computed from just the history they need (:func:`history_for`); so do rows
    already marked by a column ``_target``. With ``arrived_col``, features count
    only what had arrived with or before their row, and the column is passed on.
    """
    passed_on = [arrived_col] if arrived_col else []
    tx = feature_input(unique_tx).select(C.TRANSACTION_ID, C.TX_DATETIME, C.CUSTOMER_ID,
                                         C.TERMINAL_ID, C.TX_AMOUNT, C.TX_FRAUD, *passed_on,
                                         *(name for name in unique_tx.columns if name == TARGET))
    if targets is not None:
        tx = history_for(tx, targets, delay_days + max(C.WINDOW_DAYS))
    own = [C.TX_AMOUNT, "TX_DURING_WEEKEND", "TX_DURING_NIGHT", *passed_on]
    return window_features(calendar_flags(tx, last_night_hour), delay_days=delay_days, arrived_col=arrived_col,
                           kept=own).select(C.TRANSACTION_ID, *C.FEATURES, *passed_on)


def assembler(output_col: str = "features") -> VectorAssembler:
    """Packs the features in model order into one vector, unscaled.

    Rows with a null feature are skipped rather than failing the job.
    """
    return VectorAssembler(inputCols=C.FEATURES, outputCol=output_col, handleInvalid="skip")


def feature_arrays(features: DataFrame) -> DataFrame:
    """``features`` as an array of 15 doubles in model order; null rows dropped."""
    complete = features.dropna(subset=C.FEATURES)
    vec = assembler().transform(complete)
    return vec.select(C.TRANSACTION_ID, vector_to_array("features").alias("features"))
