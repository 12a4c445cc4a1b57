"""Remove long word sequences that repeat across or within documents.

A window is ``WINDOW`` consecutive words (runs of characters other than ASCII
white space, unchanged). Every word goes that a repeated window covers, at
each of its places. Windows are judged on the input.

Comparing all windows would move many times the text. Instead, short runs of
words (k-mers) are taken as the edges of a de Bruijn graph, and each window
belongs to the k-mer of the least hash inside it. The windows of one such
place form a path:

* a k-mer that occurs once has no repeated window;
* where a k-mer's path is the same at all its places, it does not branch, and
  all its windows repeat: the path is settled as a whole;
* only windows of branching k-mers are compared with each other, once for each
  distinct path, and the result goes back to the places by the path's hash.

Null and empty texts have no words. Repeated rows count as repeated places.
Facts travel between steps by the id and the hash of the text they are about,
so rows with equal or null ids cannot be mixed up. With the id in each key, all
steps need the same columns of the documents, which are thus shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riskwatch.llm.columns import encoded, list_rows

WINDOW = 35
KMER = 8
BASE = 0x9E3779B97F4A7C15
#: The low bits of a k-mer's hash, which give way to its place.
PLACE = np.uint64(0xFF)
#: One of them marks k-mers whose paths branch, in what a text is told of its k-mers.
BRANCHES = 1


def _running(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, from runs of half the length."""
    if len(hashes) < length:
        return hashes[:0]
    found, covered = hashes, 1
    for digit in f"{length:b}"[1:]:
        found = found[:len(found) - covered] * np.uint64(pow(BASE, covered, 2**64)) + found[covered:]
        covered *= 2
        if digit == "1":
            found = found[:len(found) - 1] * np.uint64(BASE) + hashes[covered:]
            covered += 1
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first of the least among each ``width`` neighbours is; the low bits of ``values`` must be zero.

    They take each value's place, so that the leftmost of equals is the
    least. Runs across which these few bits start anew take places counted
    from elsewhere.
    """
    starts, places = np.arange(len(values) - width + 1), np.arange(len(values))
    half = (int(PLACE) + 1) // 2
    found = [starts + ((_least(values | (places + shift).astype("u8") & PLACE, width) & PLACE).astype("i8") - shift - starts
                       & int(PLACE)) for shift in (0, half)]
    return np.where(starts & int(PLACE) < half, *found)


class Paths:
    """The windows of one text, grouped by the place of their k-mer."""

    def __init__(self, text: bytes):
        self.words = text.split()
        hashes = np.fromiter(map(xxh3_64_intdigest, self.words), "u8", len(self.words))
        self.windows = _running(hashes, WINDOW)
        if not len(self.windows):
            self.kmers = self.starts = self.ends = self.hashes = np.zeros(0, "i8")
            return
        kmers = _running(hashes, KMER)
        kmers = (kmers ^ kmers >> np.uint64(32)) * np.uint64(BASE) & ~PLACE
        first = _first_least(kmers, WINDOW - KMER + 1)
        self.starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
        self.ends = np.r_[self.starts[1:], len(first)]
        offset = (first[self.starts] - self.starts).astype("u8")
        mixed = self.windows[self.starts] * np.uint64(BASE) + self.windows[self.ends - 1]
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(BASE) + (offset << np.uint64(8)) + (self.ends - self.starts).astype("u8")
        self.kmers, self.hashes = kmers[first[self.starts]].view("i8"), mixed.view("i8")

    def repeated(self, settled: np.ndarray, paths: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Whether each word is in a repeated window.

        ``settled``: k-mers whose windows all repeat; ``paths``, ``windows``:
        hashes of paths, and which of their windows repeat, as bits.
        """
        bits = np.where(np.isin(self.kmers, settled), -1, 0)
        if len(paths):
            order = np.argsort(paths)
            at = np.minimum(np.searchsorted(paths[order], self.hashes), len(paths) - 1)
            found = order[at]
            bits |= np.where(paths[found] == self.hashes, windows[found], 0)
        lengths = self.ends - self.starts
        within = np.arange(len(self.windows)) - np.repeat(self.starts, lengths)
        starts = np.flatnonzero(np.repeat(bits, lengths) >> within & 1)
        change = np.zeros(len(self.words) + 1, "i8")
        change[starts] += 1
        np.subtract.at(change, starts + WINDOW, 1)
        return np.cumsum(change)[:-1] > 0


def _rows(found: list[list[np.ndarray]], names: list[str]) -> pa.ListArray:
    """A list of structs for each text, from each text's columns."""
    ends = np.cumsum([0, *(len(columns[0]) for columns in found)])
    columns = [np.concatenate([np.zeros(0, "i8"), *(x[i] for x in found)]) for i in range(len(names))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(map(pa.array, columns), names))


def _paths(texts: pa.Array) -> pa.Array:
    found = [Paths(text) for text in encoded(texts)]
    return _rows([[x.kmers, x.hashes] for x in found], ["kmer", "path"])


def _branching_paths(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    found = []
    for text, kmers in zip(encoded(texts), list_rows(repeated), strict=True):
        kmers = kmers[kmers & BRANCHES > 0] - BRANCHES
        own = Paths(text) if len(kmers) else Paths(b"")
        found.append([{"path": int(own.hashes[i]), "windows": own.windows[own.starts[i]:own.ends[i]].view("i8")}
                      for i in np.flatnonzero(np.isin(own.kmers, kmers))])
    return pa.array(found, pa.list_(pa.struct({"path": pa.int64(), "windows": pa.list_(pa.int64())})))


def _kept(texts: pa.Array, repeated: pa.Array, paths: pa.Array, windows: pa.Array) -> pa.Array:
    counts, removed, kept = [], [], []
    for text, kmers, *branching in zip(encoded(texts), list_rows(repeated), list_rows(paths), list_rows(windows), strict=True):
        settled = kmers[kmers & BRANCHES == 0]
        if len(settled) or len(branching[0]):
            own = Paths(text)
            words, gone = own.words, own.repeated(settled, *branching)
            kept.append(b" ".join(word for word, out in zip(words, gone.tolist(), strict=True) if not out))
            removed.append(int(gone.sum()))
        else:
            words = text.split()
            kept.append(b" ".join(words))
            removed.append(0)
        counts.append(len(words))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
        ["n_words", "n_removed", "kept"])


def _once(function: Callable, kind: str, *columns: Column | str) -> Column:
    """A function's column that a plan does not work out again for each use."""
    return F.arrow_udf(function, kind).asNondeterministic()(*columns)


def _with_facts(texts: DataFrame, facts: DataFrame) -> DataFrame:
    """Texts with what was found about each; ids may be null."""
    facts = facts.withColumnsRenamed({"doc_id": "_id", "print": "_print"})
    return texts.join(facts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print")), "left").drop("_id", "_print")


def drop_repeated_spans(documents: DataFrame) -> DataFrame:
    """Each document's words without repeated windows.

    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by one space.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("print"))
    row = ["doc_id", "print"]
    places = keyed.select(*row, _once(_paths, "array<struct<kmer: long, path: long>>", "text").alias("paths")).select(*row, F.inline("paths"))
    kmers = (places.groupBy("kmer")
             .agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
             .where("n > 1").select("kmer", F.when(F.col("low") != F.col("high"), F.col("kmer") + BRANCHES).otherwise(F.col("kmer")).alias("fact")))
    facts = places.select(*row, "kmer").join(kmers, "kmer").groupBy(*row).agg(F.collect_set("fact").alias("kmers"))
    none = F.array().cast("array<long>")
    texts = _with_facts(keyed, facts).withColumn("kmers", F.coalesce("kmers", none))

    open_paths = texts.select(*row, _once(
        _branching_paths, "array<struct<path: long, windows: array<long>>>", "text", "kmers").alias("paths")).select(
        *row, F.inline("paths"))
    distinct = open_paths.groupBy("path").agg(F.count("*").alias("n"), F.first("windows").alias("windows"))
    repeated = distinct.select("n", F.explode("windows").alias("window"))
    repeated = repeated.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    # all windows of a path with several places repeat, so one of them stands for all; other paths learn which do
    learning = distinct.select("path", F.when(F.col("n") > 1, -1).otherwise(1).cast("long").alias("bit"), F.posexplode(
        F.when(F.col("n") > 1, F.slice("windows", 1, 1)).otherwise(F.col("windows"))).alias("at", "window"))
    bits = learning.join(repeated, "window").groupBy("path").agg(F.bit_or(F.expr("shiftleft(bit, at)")).alias("windows"))
    closed = open_paths.select(*row, "path").join(bits, "path").groupBy(*row).agg(
        F.collect_set(F.struct("path", "windows")).alias("found"))
    done = _with_facts(texts, closed).select("doc_id", _once(
        _kept, "struct<n_words: long, n_removed: long, kept: string>", "text", "kmers", F.coalesce("found.path", none), F.coalesce("found.windows", none)).alias("kept"))
    return done.select("doc_id", "kept.*")
