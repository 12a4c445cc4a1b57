"""Near duplicates by fingerprints that differ in few bits.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. Each run of ``shingle`` words is hashed, and a fingerprint's bit is set
if more than half of the hashes have it. Texts link when their fingerprints
differ in at most ``distance`` bits; groups are what such links connect.

Null and empty texts have fingerprint zero and link like any other. A group
is named by its smallest id; rows without an id are named last, so a group
of such rows alone has a null name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskwatch.llm.columns import encoded
from riskwatch.llm.components import components
from riskwatch.session import read_back, run_dir

BITS = 64
SEED = 42
#: Hashes whose bits are counted at once, and trie node pairs expanded at once: they bound a task's memory.
COUNTED, EXPANDED = 1 << 15, 1 << 19


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one text in UTF-8, unsigned."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1).tolist()
    starts = [0, *(end + 1 for end in ends[:-1])]
    hashes = np.array([xxh64_intdigest(joined[start:end], SEED)
                       for start, end in zip(starts, ends[min(shingle, len(ends)) - 1:], strict=False)], "<u8")
    set_bits = sum(np.unpackbits(hashes[at:at + COUNTED].view("u1").reshape(-1, 8), axis=1, bitorder="little")
                   .sum(axis=0, dtype="i8") for at in range(0, len(hashes), COUNTED))
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The fingerprints (long, its 64 bits) of a text column."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [simhash(text, shingle) for text in encoded(texts)]
        return pa.array(np.array(found, "u8").view("i8"))

    return fingerprints.asNondeterministic()(text)


def _merged(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``labels`` (each row's smallest known companion) after linking the rows ``x`` with the rows ``y``."""
    while True:
        a, b = labels[x], labels[y]
        if np.array_equal(a, b):
            return labels
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, higher := labels[labels]):
            labels = higher


def trie_links(groups: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each row, the first row that links of at most ``distance`` bits within its group lead to.

    Rows must be sorted by group and fingerprint, so each node of the binary
    trie of a group is a range of rows. Pairs of nodes go down together, one
    bit at a time, and are dropped once they differ in more than ``distance``
    bits, or when all their rows are linked already: a dense cluster costs no
    more than its own size.
    """
    n = len(prints)
    labels, rows = np.arange(n), np.arange(n)
    near = (groups[1:] == groups[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= distance)
    labels = _merged(labels, rows[1:][near], rows[:-1][near])
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if n else rows
    ends = np.r_[starts[1:], n] if n else rows
    ones = [np.r_[0, np.cumsum((prints >> np.uint64(bit) & np.uint64(1)).astype("i4"))] for bit in range(BITS)]
    waiting = [(BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > EXPANDED:
            waiting += [(bit, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        changes = np.r_[0, 0, np.cumsum(labels[1:] != labels[:-1])]
        a, a_end, b, b_end, bits = pairs
        linked = (labels[a] == labels[b]) & (changes[a_end] == changes[a + 1]) & (changes[b_end] == changes[b + 1])
        a, a_end, b, b_end, bits = pairs = pairs[:, ~linked]
        if not pairs.size:
            continue
        if bit < 0:
            labels = _merged(labels, a, b)
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        close = single & (np.bitwise_count(prints[a] ^ prints[b]) <= distance)
        labels = _merged(labels, a[close], b[close])
        a, a_end, b, b_end, bits = pairs[:, ~single]
        a_mid, b_mid = a_end - ones[bit][a_end] + ones[bit][a], b_end - ones[bit][b_end] + ones[bit][b]
        crossed = a != b  # of a node with itself, the two halves meet once
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, bits]), np.stack([a_mid, a_end, b_mid, b_end, bits]),
            np.stack([a, a_mid, b_mid, b_end, bits + 1]),
            np.stack([a_mid, a_end, b, b_mid, bits + 1])[:, crossed]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)]
        waiting.append((bit - 1, below))
    return labels


def _finer(fixed: int, parts: int) -> list[int]:
    """``fixed`` with one of ``parts`` shares of the other bits added each time."""
    free = [bit for bit in range(BITS) if not fixed >> bit & 1]
    return [fixed | sum(1 << bit for bit in share.tolist()) for share in np.array_split(free, parts)]


def _signed(value: int) -> int:
    return value - 2**BITS if value >> BITS - 1 else value


def _blocks(prints: DataFrame, distance: int, most: int) -> DataFrame:
    """(block, print): any two fingerprints within ``distance`` meet in a block of at most about ``most``.

    Of ``distance + 1`` shares of the bits, such a pair agrees in one, so rows
    are dealt by each share. Fuller blocks are dealt again by shares of the
    bits left. That ends when 20 bits are left, which bounds any block.
    """
    spark = prints.sparkSession
    folder = run_dir(spark, "fingerprint-blocks")
    rows, fixed, done = prints.withColumn("mask", F.lit(0).cast("long")), {0}, None
    for step in range(BITS):
        deal = [(_signed(mask), _signed(finer)) for mask in fixed for finer in _finer(mask, distance + 1)]
        shares = spark.createDataFrame(deal, "mask long, finer long")  # a few hundred at most
        rows = rows.join(F.broadcast(shares), "mask").select(
            "print", F.col("finer").alias("mask"), F.xxhash64("finer", F.col("print").bitwiseAND(F.col("finer"))).alias("block"))
        fixed = {finer for mask in fixed for finer in _finer(mask, distance + 1)}
        full = rows.groupBy("block").count().where(F.col("count") > most).select("block")
        full.write.parquet(f"{folder}/{step}")
        full = read_back(spark, f"{folder}/{step}", full)
        if BITS - max(map(int.bit_count, fixed)) <= 20 or full.isEmpty():
            break
        fine = rows.join(full, "block", "left_anti").select("block", "print")
        done = fine if done is None else done.union(fine)
        rows = rows.join(full, "block", "left_semi").select("print", "mask")
    rows = rows.select("block", "print")
    return rows if done is None else done.union(rows)


def near_links(prints: DataFrame, distance: int = 3, most: int = 100_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (print: long) within ``distance`` bits.

    Within a block, each fingerprint links to the first of those it is
    connected with, so there are never more links than rows.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            prints = table["print"].to_numpy().view("u8")
            first = trie_links(table["block"].to_numpy(), prints, distance)
            moved = first != np.arange(len(first))
            return pa.RecordBatch.from_pydict({"a": prints[moved].view("i8"), "b": prints[first[moved]].view("i8")})

        held, count = [], 0
        for batch in batches:
            blocks = batch["block"].to_numpy()
            last = int(np.searchsorted(blocks, blocks[-1])) if len(blocks) else 0
            if held and len(blocks) and (last or held[-1]["block"][-1].as_py() != blocks[0]) and count >= most:
                yield found(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held, count, batch = [], 0, batch.slice(last)
            held.append(batch)
            count += batch.num_rows
        if held:
            yield found(pa.Table.from_batches(held))

    rows = _blocks(prints.select("print").distinct(), distance, most)
    return rows.repartition("block").sortWithinPartitions("block", F.col("print") < 0, "print").mapInArrow(
        link, "a long, b long")


def group_near(rows: DataFrame, distance: int = 3) -> DataFrame:
    """(print, first): the least ``key`` among all rows whose fingerprints are connected with it."""
    classes = rows.groupBy("print").agg(F.min("key").alias("first"))
    groups = components(near_links(rows.select("print"), distance)).withColumnRenamed("node", "print")
    joined = classes.join(groups, "print")
    named = joined.groupBy("component").agg(F.min("first").alias("group_first"))
    named = groups.join(named, "component").select("print", "group_first")
    return classes.join(named, "print", "left").select("print", F.coalesce("group_first", "first").alias("first"))


def _written(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = f"{run_dir(spark, 'fingerprints')}/rows"
    rows.write.parquet(path)
    return read_back(spark, path, rows)


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Each document's fingerprint (``print``) and the smallest id of its group (``component_id``)."""
    unnamed = F.struct(F.col("doc_id").isNull(), "doc_id")
    rows = _written(documents.sparkSession,
                    documents.select("doc_id", fingerprint("text", shingle).alias("print"))).withColumn("key", unnamed)
    groups = group_near(rows, distance)
    return rows.join(groups, "print").select("doc_id", "print", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``documents`` with one row of each group: that of the smallest id, and the least text hash among equals."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("doc_id", "text").alias("text"))
    rows = _written(documents.sparkSession,
                    documents.select(key.alias("key"), fingerprint("text", shingle).alias("print")))
    first = group_near(rows, distance).select(F.col("first.text").alias("text"), F.col("first.id").alias("id")).distinct()
    packed = documents.select(F.struct("*").alias("row"), key.alias("key"))
    keyed = packed.select("row", F.col("key.text").alias("text"), F.col("key.id").alias("id"))
    return keyed.join(first, ["text", "id"], "left_semi").dropDuplicates(["text", "id"]).select("row.*")
