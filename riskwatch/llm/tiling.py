"""Find test items inside documents, also where their passages were reordered.

Greedy string tiling: runs of ``SEED_WORDS`` words that a document and an item
share are joined as seeds, matches grow from them, and the longest match that
overlaps no earlier one is marked again and again. An item counts as leaked
when the marked tiles cover a given share of its words.

Words are runs of letters, digits and underscores in lower case. Null and
empty texts match nothing. Items of fewer than ``SEED_WORDS`` words turn up in
many sentences by chance; they count as leaked where they are a whole line.
Repeated items are reported each.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.llm.columns import strings

SEED_WORDS = 5
COVERED = 0.8
#: Words of the items that one pass over the documents searches for; larger test sets take more passes.
BLOCK_WORDS = 2_000_000
BASE = 0x9E3779B97F4A7C15
WORD = re.compile(r"\w+").findall
#: Slots of the table that tells most words' hashes from those of seeds.
SLOTS = 1 << 22


def _running(text: str) -> tuple[np.ndarray, int]:
    """The running hash of every ``SEED_WORDS`` words, and the number of words."""
    words = WORD(text.lower())
    hashes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    found = np.zeros(max(0, len(words) - SEED_WORDS + 1), "u8")
    for i in range(SEED_WORDS):
        found *= np.uint64(BASE)
        found += hashes[i:i + len(found)]
    return found ^ found >> np.uint64(29), len(words)


def tiles(pairs: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches (document word, item word, length), given all shared seeds (the same, as rows)."""
    order = np.lexsort((pairs[:, 0], pairs[:, 0] - pairs[:, 1]))
    at, item = pairs[order].T
    breaks = np.flatnonzero((np.diff(at - item) != 0) | (np.diff(at) != 1)) + 1
    starts = np.r_[0, breaks]
    lengths = np.diff(np.r_[starts, len(at)]) + least - 1
    waiting = [(-length, a, b) for length, a, b in zip(lengths.tolist(), at[starts].tolist(), item[starts].tolist(), strict=True)]
    heapq.heapify(waiting)
    marked, marked_item, found = set(), set(), []
    while waiting:
        length, a, b = heapq.heappop(waiting)
        free = [i for i in range(-length) if a + i not in marked and b + i not in marked_item]
        if len(free) == -length:
            found.append((a, b, -length))
            marked.update(range(a, a - length))
            marked_item.update(range(b, b - length))
            continue
        for part in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1):
            if len(part) >= least:
                heapq.heappush(waiting, (-len(part), a + int(part[0]), b + int(part[0])))
    return found


class Items:
    """The seeds of some test items, ready to be looked up."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        hashed = [_running(text) for _, text in items]
        self.ids, self.words = [i for i, _ in items], np.array([n for _, n in hashed])
        seeds = np.concatenate([x for x, _ in hashed]) if hashed else np.zeros(0, "u8")
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.item = np.repeat(np.arange(len(hashed)), [len(x) for x, _ in hashed])[order]
        self.at = np.concatenate([np.arange(len(x)) for x, _ in hashed] or [order])[order]
        self.short: dict[str, list[int]] = {}
        for i in np.flatnonzero((self.words > 0) & (self.words < SEED_WORDS)).tolist():
            self.short.setdefault(" ".join(WORD(items[i][1].lower())), []).append(i)
        self.maybe = np.zeros(SLOTS, bool)
        self.maybe[self.seeds & np.uint64(SLOTS - 1)] = True

    def covered(self, text: str, least: float) -> list[tuple[int, float]]:
        """Items of which the text covers at least the share ``least``, with that share."""
        found = [(self.ids[i], 1.0) for i in self._short_lines(text)] if self.short else []
        running, _ = _running(text)
        places = np.flatnonzero(self.maybe[running & np.uint64(SLOTS - 1)])
        seeds, which, times = np.unique(running[places], return_inverse=True, return_counts=True)
        first = np.searchsorted(self.seeds, seeds)
        counts = np.searchsorted(self.seeds, seeds, "right") - first
        if not counts.sum():
            return found
        # each place of an item that the text has a seed of, once, however often the text repeats it
        rows = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        order = np.argsort(self.item[rows], kind="stable")
        rows, seed = rows[order], np.repeat(np.arange(len(seeds)), counts)[order]
        items, starts, sizes = np.unique(self.item[rows], return_index=True, return_counts=True)
        places, ends = places[np.argsort(which, kind="stable")], np.cumsum(times)
        for i in np.flatnonzero(SEED_WORDS * sizes >= least * self.words[items]):  # no tiles can cover enough of the others
            own = slice(starts[i], starts[i] + sizes[i])
            n = times[seed[own]]
            at = places[np.repeat(ends[seed[own]] - np.cumsum(n), n) + np.arange(n.sum())]
            pairs = np.stack([at, np.repeat(self.at[rows[own]], n)], axis=1)
            share = sum(length for _, _, length in tiles(pairs)) / int(self.words[items[i]])
            if share >= least:
                found.append((self.ids[items[i]], share))
        return found

    def _short_lines(self, text: str) -> list[int]:
        """The short items that a line of the text consists of."""
        return sorted({i for line in text.lower().splitlines() for i in self.short.get(" ".join(WORD(line)), ())})


@lru_cache(maxsize=2)
def _items(items: tuple[tuple[int, str], ...]) -> Items:
    return Items(items)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items in blocks of bounded size; only one is in memory at a time."""
    block, words = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        words += len(row.text.split())
        if words >= BLOCK_WORDS:
            yield tuple(block)
            block, words = [], 0
    if block:
        yield tuple(block)


def leaked_items(text: Column | str, items: tuple[tuple[int, str], ...], least: float = COVERED) -> Column:
    """Of a text column, the items (item_id, covered) of which it holds at least the share ``least``."""

    @F.arrow_udf("array<struct<item_id: long, covered: double>>")
    def search(texts: pa.Array) -> pa.Array:
        index = _items(items)
        found = [[{"item_id": i, "covered": share} for i, share in index.covered(text, least)] for text in strings(texts)]
        return pa.array(found, pa.list_(pa.struct({"item_id": pa.int64(), "covered": pa.float64()})))

    return search.asNondeterministic()(text)


def leaks(documents: DataFrame, benchmark: DataFrame, least: float = COVERED) -> DataFrame:
    """One row (doc_id, item_id, covered) for each item that a document leaks."""
    found = [documents.select("doc_id", leaked_items("text", items, least).alias("leaked")).selectExpr("doc_id", "inline(leaked)")
             for items in _blocks(benchmark)]
    empty = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, covered double")
    for rows in found:
        empty = empty.union(rows)
    return empty


def drop_leaking(documents: DataFrame, benchmark: DataFrame, least: float = COVERED) -> DataFrame:
    """``documents`` without those that leak an item."""
    for items in _blocks(benchmark):
        documents = documents.where(F.size(leaked_items("text", items, least)) == 0)
    return documents
