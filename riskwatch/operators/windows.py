"""Trailing-window totals whose tasks hold equal shares of the rows, however skewed the keys are.

A window ``Window.partitionBy(key).orderBy(t).rangeBetween(...)`` sorts every
row of a key in one task. One terminal or card can carry a large share of
all rows, so that plan does not scale. Here a trailing total over
``(t - a, t - b]`` is written as the difference of two *prefix totals*
``P(t - b) - P(t - a)``, where ``P(x)`` sums the weights of the key's rows
with time ``<= x``. A prefix total at a time that is not a row's own is read at
a *probe*: a row without weight at that instant.

All rows and probes are dealt out in ranges of (key, time, id) that hold about
equally many of them, so a hot key is cut wherever its rows are dense, even
within one instant. Each task adds up its range in order. A range's last key
may go on in the next one, so each task also reports what that key came to;
these reports, one row for each task, are added up and joined back.

At the same instant rows come before probes, as a range frame includes its
peers. The result is exact for any cut. Integer weights give exact sums.

Probes cost several rows for each one, and most keys lie within one range.
:func:`trailing_totals` therefore looks the windows of such keys up among their
own rows, and leaves to prefix totals only keys that a range may have cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwatch.session import read_back, run_dir

CLOSING = -1  # the probe number of a task's report
ROWS_AT_ONCE = 1 << 17  # rows that a task adds up together
ROWS_OF_A_KEY = 1 << 20  # rows of one key that a task holds; larger keys go by prefix totals


def trailing_totals(
    rows: DataFrame,
    id_col: str,
    key_cols: Sequence[str],
    time_col: str,
    end_col: str,
    weight_cols: Sequence[str],
    spans: Sequence[int],
    carried: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Totals of each row's key over ``(end - span, end]`` for each span, as columns ``<weight>_<position of the span>``.

    ``rows`` holds one row per (id, key) with ``time_col`` and ``end_col`` in
    epoch microseconds, whole-number keys that are not null, and integer
    weights. Rows with a null end count in others' totals but get none. The
    columns ``carried`` are passed on. ``ranges`` is the number of ranges, by
    default that of shuffle partitions.
    """
    spark, keys, weights, carried = rows.sparkSession, list(key_cols), list(weight_cols), list(carried)
    points = rows.select(id_col, *keys, *carried, F.col(time_col).alias("_t"), F.col(end_col).alias("_end"),
                         *[F.coalesce(F.col(w).cast("long"), F.lit(0).cast("long")).alias(w) for w in weights])
    order = [*keys, "_t", id_col]
    points = points.repartitionByRange(ranges, *order) if ranges else points.repartitionByRange(*order)
    names = [f"{w}_{i}" for w in weights for i in range(len(spans))]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in points.schema.fields]
                          + [T.StructField(name, T.LongType()) for name in names] + [T.StructField("_cut", T.BooleanType())])
    found = points.sortWithinPartitions(*keys, "_t").mapInArrow(
        _totals_of_whole_keys([id_col, *keys, *carried], keys, weights, spans), schema)
    path = run_dir(spark, "trailing_totals")
    found.write.parquet(path)  # whole and cut keys must come from the same ranges
    found = read_back(spark, path, found)

    cut = found.where("_cut")
    offsets = F.array(*[F.col("_t") - F.col("_end") + span for span in (0, *spans)])
    asked = F.when(F.col("_end").isNotNull(), offsets).otherwise(F.array().cast("array<bigint>"))
    probed = prefix_totals_at_probes(cut.withColumn("_offsets", asked), id_col, keys, "_t", weights, "_offsets", ranges)
    totals = probed.groupBy(id_col, *keys).agg(*[
        F.sum(F.when(F.col("probe") == 0, F.col(w)).when(F.col("probe") == i + 1, -F.col(w))).alias(f"{w}_{i}")
        for w in weights for i in range(len(spans))])
    if carried:
        totals = totals.join(cut.select(id_col, *keys, *carried), [id_col, *keys])
    columns = [id_col, *keys, *carried, *names]
    return found.where("not _cut").select(*columns).unionByName(totals.select(*columns))


def _totals_of_whole_keys(kept: list[str], keys: list[str], weights: list[str], spans: Sequence[int]):
    """Total the keys that lie within a task's range; pass on the rows of its first, its last and very large keys."""

    def filled(columns: dict[str, pa.Array], rows: int, schema: pa.Schema) -> list[pa.RecordBatch]:
        """Record batches of a schema from some of its columns; the others are null."""
        return pa.table([columns[field.name] if field.name in columns else pa.nulls(rows, field.type) for field in schema],
                        names=schema.names).to_batches()

    def pass_on(rows: pa.Table, schema: pa.Schema) -> list[pa.RecordBatch]:
        given = {name: rows[name] for name in rows.column_names} | {"_cut": pa.array(np.ones(len(rows), bool))}
        return filled(given, len(rows), schema)

    def total(rows: pa.Table, starts: np.ndarray, schema: pa.Schema) -> list[pa.RecordBatch]:
        asked = rows["_end"].is_valid().to_numpy()
        time, end = rows["_t"].to_numpy(), rows["_end"].fill_null(0).to_numpy()[asked]
        first, last = int(time.min()) - 1, int(time.max())
        # one ascending number for each (key, time)
        number = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(rows)])) * (last - first + 1)
        at, own = number + (time - first), number[asked]
        until = np.searchsorted(at, own + (np.clip(end, first, last) - first), "right")
        since = [np.searchsorted(at, own + (np.clip(end - span, first, last) - first), "right") for span in spans]
        given = {name: rows[name].filter(pa.array(asked)) for name in kept}
        for w in weights:
            sums = np.r_[0, np.cumsum(rows[w].to_numpy())]
            given |= {f"{w}_{i}": pa.array(sums[until] - sums[begin]) for i, begin in enumerate(since)}
        return filled(given | {"_cut": pa.array(np.zeros(len(own), bool))}, len(own), schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh, cut, schema = [], 0, None, None

        def settle(closing: bool) -> Iterator[pa.RecordBatch]:
            """Deal with the keys that have ended; hold the rows of the last one, which may go on."""
            nonlocal held, cut
            rows = pa.Table.from_batches(held)
            columns = [rows[key].to_numpy() for key in keys]
            changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
            starts = np.r_[0, np.flatnonzero(changed) + 1]
            key_at = [tuple(column[at] for column in columns) for at in (0, -1)]
            if cut is None:
                cut = key_at[0]
            begin, end = 0, int(starts[-1])
            if key_at[0] == cut:
                begin = int(starts[1]) if len(starts) > 1 else len(rows)
                yield from pass_on(rows.slice(0, begin), schema)
            inner = starts[(starts >= begin) & (starts < end)]
            # times and keys together must fit into 64 bits
            reach = max(1, 2**62 // (int(np.ptp(rows["_t"].to_numpy())) + 2))
            for i in range(0, len(inner), reach):
                until = int(inner[i + reach]) if i + reach < len(inner) else end
                yield from total(rows.slice(inner[i], until - inner[i]), inner[i:i + reach] - inner[i], schema)
            rest = rows.slice(max(begin, end))
            if len(rest) and (closing or len(rest) > ROWS_OF_A_KEY):
                cut = key_at[1]
                yield from pass_on(rest, schema)
                rest = rest.slice(len(rest))
            held = rest.to_batches() if len(rest) else []

        for batch in batches:
            if not len(batch):
                continue
            schema = schema or pa.schema([*batch.schema, *[(f"{w}_{i}", pa.int64()) for w in weights for i in range(len(spans))],
                                          ("_cut", pa.bool_())])
            held.append(batch)
            fresh += len(batch)
            if fresh >= ROWS_AT_ONCE:
                fresh = 0
                yield from settle(closing=False)
        if held:
            yield from settle(closing=True)

    return add


def prefix_totals_at_probes(
    rows: DataFrame,
    id_col: str,
    key_cols: Sequence[str],
    time_col: str,
    weight_cols: Sequence[str],
    offsets_col: str,
    ranges: int | None = None,
) -> DataFrame:
    """Prefix totals of each row's key at ``t - offset`` for each of its offsets.

    ``rows`` holds one row per (id, key) with ``time_col`` in epoch
    microseconds, whole-number keys that are not null, integer weight columns
    and an array column of offsets in microseconds. The result has one row per
    (id, key, probe position): ``id_col``, the key columns, ``probe`` (position
    in the offsets array) and one column per weight holding the prefix total at
    ``t - offset`` (rows of the key with time ``<= t - offset``).

    The totals within ranges are written to the shared folder before they are
    joined. ``ranges`` is their number, by default that of shuffle partitions.
    """
    spark, keys, weights = rows.sparkSession, list(key_cols), list(weight_cols)
    zero = F.lit(0).cast("long")
    real = F.struct(F.lit(CLOSING).alias("probe"), F.col(time_col).alias("_t"),
                    *[F.coalesce(F.col(w).cast("long"), zero).alias(w) for w in weights])
    probes = F.transform(offsets_col, lambda off, i: F.struct(
        i.alias("probe"), (F.col(time_col) - off).alias("_t"), *[zero.alias(w) for w in weights]))
    points = (rows.select(id_col, *keys, F.explode(F.concat(F.array(real), probes)).alias("_p"))
              .select(id_col, *keys, "_p.*").withColumn("_probes", F.col("probe") != CLOSING))
    order = [*keys, "_t", "_probes", id_col]
    points = points.repartitionByRange(ranges, *order) if ranges else points.repartitionByRange(*order)
    points = points.sortWithinPartitions(*keys, "_t", "_probes").select(id_col, *keys, "probe", *weights)

    schema = T.StructType([*points.schema.fields, T.StructField("part", T.IntegerType())])
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    totals = points.mapInArrow(_running_totals(id_col, keys, weights), schema)
    path = run_dir(spark, "prefix_totals")
    totals.write.parquet(path)  # a range's number must mean the same range in both uses below
    totals = read_back(spark, path, totals)

    in_order = Window.orderBy("part")
    before = totals.where(F.col("probe") == CLOSING).select(
        *keys, F.lead("part").over(in_order).alias("part"),
        *[F.sum(w).over(Window.partitionBy(*keys).orderBy("part")).alias(f"_before_{w}") for w in weights])
    # one row for each task that wrote totals
    probed = totals.where(F.col("probe") != CLOSING).join(F.broadcast(before), [*keys, "part"], "left")
    return probed.select(id_col, *keys, "probe", *[(F.col(w) + F.coalesce(f"_before_{w}", zero)).alias(w) for w in weights])


def _running_totals(id_col: str, keys: list[str], weights: list[str]):
    """Replace each probe's weights by its key's totals so far in this task; close with the last key's totals."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, held, kind = TaskContext.get().partitionId(), None, [0] * len(weights), None
        for batch in batches:
            if not len(batch):
                continue
            kind = batch.schema
            columns = [batch[key].to_numpy() for key in keys]
            changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
            starts = np.r_[0, np.flatnonzero(changed) + 1]
            lengths = np.diff(np.r_[starts, len(batch)])
            goes_on = last == [column[0] for column in columns]
            done = {}
            for i, name in enumerate(weights):
                values = batch[name].to_numpy()
                total = np.cumsum(values)
                offset = total[starts] - values[starts]  # what earlier keys of the batch came to
                if goes_on:
                    offset[0] -= held[i]
                done[name] = total - np.repeat(offset, lengths)
                held[i] = int(done[name][-1])
            last = [column[-1] for column in columns]
            found = pa.RecordBatch.from_arrays(
                [pa.array(done[name]) if name in done else batch[name] for name in kind.names]
                + [pa.array(np.full(len(batch), part, "i4"))], [*kind.names, "part"])
            yield found.filter(pa.array(batch["probe"].to_numpy() != CLOSING))
        if last is not None:
            row = {**dict(zip(keys, last, strict=True)), **dict(zip(weights, held, strict=True)), id_col: None, "probe": CLOSING}
            yield pa.RecordBatch.from_arrays([pa.array([row[field.name]], field.type) for field in kind]
                                             + [pa.array([part], pa.int32())], [*kind.names, "part"])

    return add
