"""Score texts with a class-based bigram model learned from the corpus itself.

A word's chance is that of its class after the class of the word before it,
times the word's share of its class. Classes are found by exchange clustering:
each word moves to the class whose words have neighbours most like its own;
all words move at once against the same counts, which are then renewed.

The vocabulary grows with the corpus, so no task ever holds it whole. Texts are
written as blocks of word numbers, each with the block's own short vocabulary.
Its words meet those of other blocks by the hash of the word, in shares of
bounded size, and take back their count and class. A frequent word arrives once
from each block, however often it stands there. Only tables of classes by
classes or by hashed neighbours, whose size is fixed, reach the driver.

A document is its words, in lower case for A to Z, and one end. Null and empty
texts are an end alone; repeated rows count and are scored as often as they
stand there. Words are told apart by 64 bits of hash. Words not learned are one
further event, whose chance comes from what is taken off the count of learned
ones; they leave the class before them standing. Without any text to learn
from, each score is 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riskwatch.llm.columns import encoded
from riskwatch.session import read_back, run_dir

CLASSES = 64
#: The end of a document is a class of its own; a word that was not learned has none.
END_CLASS, UNKNOWN = CLASSES, 255
#: No word has a space in it.
END = b" "
#: Neighbours are told apart by so many hashes on either side.
NEIGHBOURS = 256
SIDES = 2 * NEIGHBOURS
#: Words of a block and, about, of a share of the vocabulary.
BLOCK, SHARE = 2_000_000, 3_000_000
#: How often words may move.
MOVES = 8
#: Neighbours looked at together.
AT_ONCE = 1 << 16


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of their width."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).view("u1").reshape(-1, values.itemsize).T.tobytes())


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "u1")
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=0).astype("i4")


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order][starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


BLOCKS = "block long, doc_id array<long>, learned array<boolean>, lengths array<int>, n long, numbers binary, words binary"


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, with the hash of each word of the block."""
    first = TaskContext.get().partitionId() << 32

    def start() -> tuple:
        known: defaultdict = defaultdict()
        known.default_factory = known.__len__  # a new word gets the next number
        return known, [], [], []

    def row(known: dict, texts: list, ids: list, learned: list) -> pa.RecordBatch:
        hashes = np.fromiter(map(xxh3_64_intdigest, known), "u8", len(known))
        return pa.RecordBatch.from_pydict({
            "block": pa.array([first]), "doc_id": pa.array([ids], pa.list_(pa.int64())),
            "learned": pa.array([learned], pa.list_(pa.bool_())), "lengths": pa.array([[*map(len, texts)]], pa.list_(pa.int32())),
            "n": pa.array([sum(map(len, texts))]), "numbers": pa.array([_pack(np.concatenate(texts))]), "words": pa.array([hashes.tobytes()])})

    block, held = start(), 0
    for batch in batches:
        for text, doc_id, learned in zip(encoded(batch["text"]), batch["doc_id"].to_pylist(), batch["learned"].to_pylist(), strict=True):
            words = text.lower().split()
            words.append(END)
            for column, value in zip(block[1:], (np.fromiter(map(block[0].__getitem__, words), "i4", len(words)), doc_id, learned), strict=True):
                column.append(value)
            held += len(words)
            if held >= BLOCK:
                yield row(*block)
                block, held, first = start(), 0, first + 1
    if held:
        yield row(*block)


def _shares_of_blocks(shares: int):
    """For each share of the vocabulary, a block's words with their counts and neighbours in texts to learn from."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                hashes = np.frombuffer(block["words"], "u8")
                share = (hashes >> np.uint64(20)) % np.uint64(shares)
                order = np.argsort(share, kind="stable")
                place = np.empty(len(order), "i8")
                place[order] = np.arange(len(order))
                text = _unpack(block["numbers"], "i4")[np.repeat(np.array(block["learned"], bool), block["lengths"])]
                beside, text = (hashes % np.uint64(NEIGHBOURS)).astype("i8")[text], place[text]
                cells, times = _counted(np.concatenate([text * SIDES + np.roll(beside, 1), text * SIDES + np.roll(beside, -1) + NEIGHBOURS]))
                counts = np.bincount(text, minlength=len(order))
                numbers, starts = np.unique(share[order], return_index=True)
                ends = [*starts[1:], len(order)]
                inside = np.searchsorted(cells, np.array([*starts, len(order)]) * SIDES)
                rows = [(int(number), block["block"], _pack(order[a:b].astype("i4")), hashes[order[a:b]].tobytes(), _pack(counts[a:b]),
                         _pack(_steps(cells[c:d] - a * SIDES)), _pack(times[c:d].astype("i4")))
                        for number, a, b, c, d in zip(numbers, starts, ends, inside, inside[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True))], ["share", "block", "numbers", "words", "counts", "cells", "times"])

    return split


def _merge(rows: pa.Table) -> pa.Table:
    """One share of the vocabulary: its words' counts and neighbours, and which of them each block asked for."""
    asked = rows.to_pylist()
    hashes = [np.frombuffer(row["words"], "u8") for row in asked]
    words, place = np.unique(np.concatenate(hashes), return_inverse=True)
    places = np.split(place, np.cumsum([*map(len, hashes)])[:-1])
    counts, cells = np.zeros(len(words), "i8"), []
    for row, at in zip(asked, places, strict=True):
        counts[at] += _unpack(row["counts"], "i8")
        own = np.cumsum(_unpack(row["cells"], "i4"), dtype="i8")
        cells.append(at[own // SIDES] * SIDES + own % SIDES)
    found, times = _counted(np.concatenate(cells), np.concatenate([_unpack(row["times"], "i4").astype("i8") for row in asked]))
    end = np.flatnonzero(words == np.uint64(xxh3_64_intdigest(END)))
    return pa.Table.from_pylist([{
        "counts": _pack(counts), "cells": _pack(_steps(found)), "times": _pack(times), "end": int(end[0]) if len(end) else -1,
        "asked": [{"block": row["block"], "numbers": row["numbers"], "places": _pack(at.astype("i4"))} for row, at in zip(asked, places, strict=True)],
    }], pa.schema([("counts", pa.binary()), ("cells", pa.binary()), ("times", pa.binary()), ("end", pa.int64()), (
        "asked", pa.list_(pa.struct([("block", pa.int64()), ("numbers", pa.binary()), ("places", pa.binary())])))]))


class Share:
    """A share of the vocabulary: counts of words, and how often each has which neighbours."""

    def __init__(self, row: dict):
        self.counts, self.end = _unpack(row["counts"], "i8"), row["end"]
        cells, self.times = np.cumsum(_unpack(row["cells"], "i4"), dtype="i8"), _unpack(row["times"], "i8")
        self.words, self.beside = cells // SIDES, cells % SIDES

    def classes(self, likely: np.ndarray | None) -> np.ndarray:
        """Each word's class: that under which its neighbours are likeliest; at first, classes are dealt out in turn."""
        found = np.arange(len(self.counts)) % CLASSES
        if likely is not None:
            starts = np.flatnonzero(np.diff(self.words, prepend=-1))
            cuts = np.r_[starts[np.unique(np.searchsorted(starts, np.arange(0, len(self.words), AT_ONCE)))], len(self.words)] if len(starts) else []
            for a, b in zip(cuts, cuts[1:], strict=False):
                own = starts[np.searchsorted(starts, a):np.searchsorted(starts, b)]
                found[self.words[own]] = np.add.reduceat(likely[self.beside[a:b]] * self.times[a:b, None].astype("f4"), own - a).argmax(axis=1)
        if self.end >= 0:
            found[self.end] = END_CLASS
        return found


def _summed(table: DataFrame, cells: int, count) -> np.ndarray:
    """The sum of what ``count`` gives for each row: an array of ``cells`` whole numbers, whatever the table's size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, "i8")
        for batch in batches:
            for at in range(len(batch)):
                total += count(batch.slice(at, 1).to_pylist()[0])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": seen, "n": total[seen]})

    found = np.zeros(cells, "i8")
    for cell, n in table.mapInArrow(add, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        found[cell] = n
    return found


def exchange(shares: DataFrame, moves: int = MOVES) -> np.ndarray | None:
    """How likely each neighbour is beside words of each class, after ``moves`` rounds; it gives every word its class."""
    likely = None
    for _ in range(moves):

        def count(row: dict, likely: np.ndarray | None = likely) -> np.ndarray:
            share = Share(row)
            cells = share.beside * (CLASSES + 1) + share.classes(likely)[share.words]
            return np.bincount(cells, share.times, SIDES * (CLASSES + 1)).astype("i8")

        table = _summed(shares.select("counts", "cells", "times", "end"), SIDES * (CLASSES + 1), count).reshape(SIDES, -1)[:, :CLASSES]
        drawn = table + (table.sum(axis=1, keepdims=True) + 1) / (table.sum() + SIDES) * SIDES
        likely = np.log(drawn / drawn.sum(axis=0)).astype("f4")
    return likely


@dataclass(frozen=True, eq=False)
class ClassTotals:
    """For each class, how many words it has and how often they occur, and how many words occur once and twice in all."""

    words: np.ndarray
    times: np.ndarray
    once: int
    twice: int

    @property
    def base(self) -> float:
        """What a word's count plus one is divided by, so that all words and one unknown one add up to 1."""
        return float(self.times.sum() + self.words.sum() + 1)

    @property
    def taken(self) -> float:
        """What is taken off each word's count for words not learned."""
        return (self.once + 1) / (self.once + 2 * self.twice + 2)


def class_totals(shares: DataFrame, likely: np.ndarray | None) -> ClassTotals:
    """Totals of the classes that ``likely`` gives."""
    n = CLASSES + 1

    def count(row: dict) -> np.ndarray:
        share = Share(row)
        classes, counts = share.classes(likely), share.counts
        return np.r_[np.bincount(classes[counts > 0], minlength=n), np.bincount(classes, counts, n).astype("i8"), (counts == 1).sum(), (counts == 2).sum()]

    found = _summed(shares.select("counts", "cells", "times", "end"), 2 * n + 2, count)
    return ClassTotals(found[:n], found[n:2 * n], int(found[-2]), int(found[-1]))


def _answers(likely: np.ndarray | None):
    """For each block, the counts and classes of the words it asked for."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                share = Share(row)
                classes = np.where(share.counts > 0, share.classes(likely), UNKNOWN).astype("u1")
                for asked in row["asked"]:
                    places = _unpack(asked["places"], "i4")
                    yield pa.RecordBatch.from_pydict({"block": [asked["block"]], "numbers": [asked["numbers"]],
                                                      "counts": [_pack(share.counts[places])], "classes": [_pack(classes[places])]})

    return answer


READ = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, words_score double, classes binary"


def _read_texts(totals: ClassTotals):
    """Each text of a block as classes, with what does not depend on their order."""

    def read(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        size = len(block["words"]) // 8
        counts, classes = np.zeros(size, "i8"), np.zeros(size, "u1")
        for answer in answers.to_pylist():
            numbers = _unpack(answer["numbers"], "i4")
            counts[numbers], classes[numbers] = _unpack(answer["counts"], "i8"), _unpack(answer["classes"], "u1")
        known = counts > 0
        base, share = np.log10((counts + 1) / totals.base), np.zeros(size)
        share[known] = np.log10((counts[known] - totals.taken) / totals.times[classes[known]])
        numbers, lengths = _unpack(block["numbers"], "i4"), np.array(block["lengths"])
        starts = np.cumsum(lengths) - lengths
        texts = np.split(classes[numbers], starts[1:])
        return pa.Table.from_pydict({
            "doc_id": pa.array(block["doc_id"], pa.int64()), "learned": block["learned"], "n_tokens": lengths.astype("i8"),
            "n_known": np.add.reduceat(known[numbers].astype("i8"), starts), "base_score": np.add.reduceat(base[numbers], starts),
            "words_score": np.add.reduceat(share[numbers], starts), "classes": [text.tobytes() for text in texts]})

    return read


def _before(classes: np.ndarray) -> np.ndarray:
    """The last known class before each word of a text."""
    last = np.maximum.accumulate(np.where(classes != UNKNOWN, np.arange(1, len(classes) + 1), 0))
    return np.r_[END_CLASS, classes][np.r_[0, last[:-1]]]


def class_chances(texts: DataFrame, totals: ClassTotals) -> np.ndarray:
    """Log10 chance of each class, and of a word not learned, after each class.

    Where a class has been followed by few others, the classes' overall
    shares count for more.
    """
    n = CLASSES + 1

    def count(row: dict) -> np.ndarray:
        classes = np.frombuffer(row["classes"], "u1")
        return np.bincount(_before(classes).astype("i8") * n + classes, minlength=n * n)

    after = _summed(texts.where("learned").select("classes"), n * n, count).reshape(n, n)
    kinds = (after > 0).sum(axis=1, keepdims=True) + 1
    chances = (after + kinds * totals.times / max(1, totals.times.sum())) / (after.sum(axis=1, keepdims=True) + kinds)
    unknown = chances @ (totals.taken * totals.words / np.maximum(1, totals.times))
    return np.log10(np.maximum(np.c_[chances, unknown], 1e-300))


def _order_score(classes: Column | str, chances: np.ndarray) -> Column:
    """What the order of a text's classes adds to its score."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for text in encoded(texts):
            own = np.frombuffer(text, "u1")
            found.append(float(chances[_before(own), np.minimum(own, END_CLASS + 1)].sum()))
        return pa.array(found, pa.float64())

    return score(classes)


def class_model_scores(documents: DataFrame, learned: Column) -> DataFrame:
    """Log10 chance of each document's text under the model of those for which ``learned`` holds.

    ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens that were
    learned), ``train_tokens`` (all that were), ``base_score`` (by the words'
    counts alone, one added to each) and ``score``.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "class-model")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return read_back(spark, f"{folder}/{name}", table)

    texts = documents.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    blocks = stored(texts.mapInArrow(_read_blocks, BLOCKS), "blocks")
    shares = 1 + (blocks.agg(F.sum("n")).first()[0] or 0) // SHARE
    split = blocks.select("block", "learned", "lengths", "numbers", "words").mapInArrow(
        _shares_of_blocks(shares), "share long, block long, numbers binary, words binary, counts binary, cells binary, times binary")
    vocabulary = stored(split.groupBy("share").applyInArrow(
        _merge, "counts binary, cells binary, times binary, end long, asked array<struct<block: long, numbers: binary, places: binary>>"), "words")
    likely = exchange(vocabulary)
    totals = class_totals(vocabulary, likely)
    answers = vocabulary.mapInArrow(_answers(likely), "block long, numbers binary, counts binary, classes binary")
    read = stored(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_read_texts(totals), READ), "texts")
    total = int(totals.times.sum())
    score = F.col("words_score") + _order_score("classes", class_chances(read, totals)) if total else F.lit(0.0)
    return read.select("doc_id", "learned", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", score.alias("score"))
