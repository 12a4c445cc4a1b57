"""Find word sequences that repeat back to back, and cut them to one turn.

A run is a stretch of words that equal the words ``period`` before them, at
least ``REPEATS`` periods and ``SHORTEST`` words long, that can't be extended
on either side. Its period is the smallest it has.

A period from b up to 2b - 1, b a power of two, is sought with blocks of b
words. A run of four such periods holds a whole block together with the next
occurrence of its words, one period on. The sums of squared differences between
a block and all places of the window behind it are one convolution, worked out
by a number-theoretic transform: whole numbers modulo a prime, so nothing is
rounded. A sum of zero marks an occurrence, and its distance seeds an extension
to both sides, which compares the words themselves.

Blocks that hold a word that doesn't come again within 2b words have no
occurrence there and are left out beforehand, so ordinary text costs little.
Null and empty texts have no words and no runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskwatch.llm.columns import encoded

REPEATS, SHORTEST = 4, 6
#: 3 * 2**30 + 1, a prime whose products fit into 64 bits; 5 generates its units.
PRIME, GENERATOR = 3221225473, 5
P = np.uint64(PRIME)
#: Words that are transformed together.
AT_ONCE = 1 << 18


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, "u8")
    while len(powers) < size // 2:
        powers = np.r_[powers, powers * np.uint64(pow(root, len(powers), PRIME)) % P]
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, whose length is a power of two."""
    count, size = rows.shape
    found, groups = rows.reshape(count, size, 1), 1
    while groups < size:  # halves of ever shorter sequences are joined; the order stays natural
        half = found.shape[1] // 2
        low, high = found[:, :half], found[:, half:]
        # at this depth, column j of ``groups`` holds the transform's j-th value of its sequence
        turned = high * _roots(2 * groups, inverse)[None, None, :] % P
        found = np.concatenate([(low + turned) % P, (low + P - turned) % P], axis=2)
        groups *= 2
    found = found.reshape(count, size)
    return found * np.uint64(pow(size, -1, PRIME)) % P if inverse else found


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and offset of each place where a block (b words) occurs in its window (2b - 1 words or numbers)."""
    size = blocks.shape[1]
    blocks, windows = blocks.astype("u8"), windows.astype("u8")
    padded = np.zeros((len(blocks), 2 * size), "u8")
    turned = padded.copy()
    padded[:, :2 * size - 1], turned[:, :size] = windows, blocks[:, ::-1]
    products = transform(transform(padded) * transform(turned) % P, inverse=True)[:, size - 1:2 * size - 1]
    squares = np.concatenate([np.zeros((len(blocks), 1), "u8"), np.cumsum(windows * windows % P, axis=1, dtype="u8")], axis=1)
    own = (blocks * blocks % P).sum(axis=1, keepdims=True)
    differences = (own + squares[:, size:] - squares[:, :size]) % P + 2 * (P - products)
    return np.nonzero(differences % P == 0)


def _matching(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, in steps of 1 or -1, equal the word ``distance`` later."""
    most = len(words) - distance - at if step > 0 else at + 1
    done, width = 0, 16
    while done < most:
        width = min(width, most - done)
        low = at + done if step > 0 else at - done - width + 1
        differ = np.flatnonzero(words[low:low + width] != words[low + distance:low + distance + width])
        if len(differ):
            return done + int(differ[0] if step > 0 else width - 1 - differ[-1])
        done, width = done + width, width * 2
    return done


@dataclass(frozen=True, order=True)
class Run:
    """A stretch of words with its smallest period."""

    start: int
    period: int
    length: int


def _next_distance(words: np.ndarray) -> np.ndarray:
    """How far on each word comes again; words that don't are as far as the text is long."""
    order = np.argsort(words, kind="stable")
    found = np.full(len(words), len(words))
    again = words[order[1:]] == words[order[:-1]]
    found[order[:-1][again]] = np.diff(order)[again]
    return found


def _seeds(words: np.ndarray, again: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Start and distance of each occurrence of a block of ``size`` words from ``size`` to 2 * ``size`` - 1 words on."""
    whole = len(words) // size
    starts = np.flatnonzero(again[:whole * size].reshape(whole, size).max(axis=1) < 2 * size) * size
    starts = starts[starts + 2 * size <= len(words)]
    numbers = np.r_[words + 1, np.zeros(2 * size, words.dtype)]  # what lies behind the text equals no word
    for some in np.array_split(starts, max(1, -(-len(starts) * size // AT_ONCE))):
        if len(some):
            blocks, offsets = occurrences(numbers[some[:, None] + np.arange(size)], numbers[some[:, None] + np.arange(size, 3 * size - 1)])
            yield from zip(some[blocks].tolist(), (offsets + size).tolist(), strict=True)


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of a text, given as one number for each different word, by start and period."""
    found: list[Run] = []
    again, size = _next_distance(words), 1
    while REPEATS * size <= len(words):
        covered, seen = _Covered(found), {}
        for at, distance in _seeds(words, again, size):
            if at < seen.get(distance, 0) or covered(at, at + size + distance):
                continue  # part of the last stretch of this distance, or of a run with a smaller period
            after = _matching(words, at, distance, 1)
            seen[distance] = at + after
            if after < size:
                continue  # equal sums of other words
            start = at - _matching(words, at - 1, distance, -1)
            run = Run(start, distance, at + after + distance - start)
            if run.length >= max(SHORTEST, REPEATS * distance):
                found.append(run)
        size *= 2
    return sorted(found)


class _Covered:
    """Tells whether one of some runs holds a stretch."""

    def __init__(self, runs: list[Run]):
        runs = sorted(runs)
        self.starts = np.array([run.start for run in runs], "i8")
        self.ends = np.maximum.accumulate(np.array([run.start + run.length for run in runs], "i8")) if runs else self.starts

    def __call__(self, start: int, end: int) -> bool:
        at = int(np.searchsorted(self.starts, start, "right"))
        return bool(at and self.ends[at - 1] >= end)


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    change = np.zeros(len(words) + 1, "i8")
    for run in runs:
        change[run.start + run.period] += 1
        change[run.start + run.length] -= 1
    return [word for word, inside in zip(words, np.cumsum(change)[:-1].tolist(), strict=True) if not inside]


def periodic_runs(text: Column | str) -> Column:
    """The runs of a text column (array of start, length and period in words) and what is left of it when each is cut to one period."""

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def find(texts: pa.Array) -> pa.Array:
        found, collapsed = [], []
        for content in encoded(texts):
            words = content.split()
            known: defaultdict = defaultdict()
            known.default_factory = known.__len__  # a new word gets the next number
            runs = find_runs(np.fromiter(map(known.__getitem__, words), "i8", len(words)))
            found.append([{"start": run.start, "length": run.length, "period": run.period} for run in runs])
            collapsed.append(b" ".join(collapse(words, runs)))
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return find.asNondeterministic()(text)
