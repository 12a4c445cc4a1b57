"""Fingerprints that tell which paragraphs differ between two texts.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is
added to three of its cells. Subtracting two tables leaves only what differs,
and cells that hold a single digest give it back, which uncovers the next
ones. Two stored fingerprints are thus compared without their texts. If
digests are left over, both tables are made larger from the texts and
subtracted again, so any number of differences is found.

Paragraphs are lines, cut further after sentence ends and at ``LONGEST``
characters; each counts once however often it stands in the text. Null and
empty texts have none: they are fully alike among themselves and not at all
like others.
"""

from __future__ import annotations

import base64
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riskwatch.llm.columns import strings

LONGEST = 400
PARAGRAPHS = re.compile(rf"[^\n.!?]{{1,{LONGEST}}}[\n.!?]*|[\n.!?]+").findall
HASHES = 3
#: Cells of a fingerprint, and how much larger tables get after a failure.
CELLS, GROWTH = 15, 4
#: Cells that are held at once when texts are compared.
AT_ONCE = 1 << 21
ODD = np.uint64(0x9E3779B97F4A7C15)
#: A stored cell: how many digests it has, and the exclusive or of these and of their checks.
CELL = np.dtype([("counts", "<i4"), ("sums", "<u8"), ("checks", "<u8")])


def digests(text: str) -> np.ndarray:
    """The digests of the text's paragraphs, each once."""
    return np.unique(np.fromiter(map(xxh3_64_intdigest, PARAGRAPHS(text)), "u8"))


def _mixed(digests: np.ndarray, times: int) -> np.ndarray:
    for _ in range(times):
        digests = (digests ^ digests >> np.uint64(32)) * ODD
    return digests ^ digests >> np.uint64(29)


def _slots(rows: np.ndarray, digests: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cells of each digest: one in each third of its row's table."""
    third = cells // HASHES
    return [rows * cells + i * third + (_mixed(digests, i + 2) % np.uint64(third)).astype("i8") for i in range(HASHES)]


class Tables:
    """Lookup tables of equal size, one for each row."""

    def __init__(self, rows: int, cells: int):
        self.cells = cells
        self.counts = np.zeros(rows * cells, "i4")
        self.sums, self.checks = np.zeros(rows * cells, "u8"), np.zeros(rows * cells, "u8")

    def add(self, rows: np.ndarray, digests: np.ndarray, sign: np.ndarray | int) -> None:
        """Add digests to their rows' tables, or take them away."""
        for slots in _slots(rows, digests, self.cells):
            np.add.at(self.counts, slots, sign)
            np.bitwise_xor.at(self.sums, slots, digests)
            np.bitwise_xor.at(self.checks, slots, _mixed(digests, 1))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be recovered: their rows, the digests, and which side has them (1 or -1)."""
        found = []
        cells = np.flatnonzero(self.counts)
        while True:
            cells = cells[(np.abs(self.counts[cells]) == 1) & (_mixed(self.sums[cells], 1) == self.checks[cells])]
            if not len(cells):
                break
            rows, digests, signs = cells // self.cells, self.sums[cells], self.counts[cells]
            first = np.unique(np.stack([rows.astype("u8"), digests]), axis=1, return_index=True)[1]
            rows, digests, signs = rows[first], digests[first], signs[first]
            self.add(rows, digests, -signs)
            found.append((rows, digests, signs))
            cells = np.unique(np.concatenate(_slots(rows, digests, self.cells)))
        if not found:
            return np.zeros(0, "i8"), np.zeros(0, "u8"), np.zeros(0, "i4")
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def left(self) -> np.ndarray:
        """Whether each row has digests that could not be recovered."""
        return ((self.counts != 0) | (self.sums != 0)).reshape(-1, self.cells).any(axis=1)


def _flat(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    return rows, np.concatenate([np.zeros(0, "u8"), *texts])


def fingerprints(texts: list[np.ndarray]) -> list[str]:
    """Each text's table of ``CELLS`` cells, in base 64."""
    tables = Tables(len(texts), CELLS)
    tables.add(*_flat(texts), 1)
    stored = np.empty((len(texts), CELLS), CELL)
    for name in CELL.names:
        stored[name] = getattr(tables, name).reshape(-1, CELLS)
    return [base64.b64encode(row.tobytes()).decode() for row in stored]


def _stored_cells(prints: list[str]) -> np.ndarray:
    return np.frombuffer(b"".join(map(base64.b64decode, prints)), CELL)


def subtract(first: list[str], second: list[str]) -> Tables:
    """What is left of each first fingerprint when the second is taken away."""
    a, b = _stored_cells(first), _stored_cells(second)
    tables = Tables(0, CELLS)
    tables.counts = a["counts"] - b["counts"]
    tables.sums, tables.checks = a["sums"] ^ b["sums"], a["checks"] ^ b["checks"]
    return tables


def recover(tables: Tables) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each row, the digests that only the first and only the second text has; and whether some are missing."""
    rows, digests, signs = tables.peel()
    left = tables.left()
    order = np.argsort(rows, kind="stable")
    ends = np.searchsorted(rows[order], np.arange(len(left) + 1))
    own = [order[a:b] for a, b in zip(ends, ends[1:])]
    return [(digests[i[signs[i] > 0]], digests[i[signs[i] < 0]]) for i in own], left


def differences(first: list[np.ndarray], second: list[np.ndarray],
                prints: tuple[list[str], list[str]] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of texts' digests, those that only the first and only the second has.

    The fingerprints (``prints``, if they are known already) are subtracted
    first; only pairs that differ in more than these can tell get larger tables.
    """
    found, left = recover(subtract(*(prints or (fingerprints(first), fingerprints(second)))))
    waiting, cells = np.flatnonzero(left), CELLS * GROWTH
    while len(waiting):
        failed = []
        for part in np.array_split(waiting, -(-len(waiting) * cells // AT_ONCE)):
            tables = Tables(len(part), cells)
            for side, sign in ((first, 1), (second, -1)):
                tables.add(*_flat([side[i] for i in part]), sign)
            recovered, left = recover(tables)
            for i, pair in zip(part.tolist(), recovered, strict=True):
                found[i] = pair
            failed.append(part[left])
        waiting, cells = np.concatenate(failed), cells * GROWTH
    return found


def likeness(first: list[np.ndarray], second: list[np.ndarray],
             prints: tuple[list[str], list[str]] | None = None) -> np.ndarray:
    """The share (0 to 1) of all paragraphs of two texts that both have, from what differs."""
    differ = np.array([len(a) + len(b) for a, b in differences(first, second, prints)])
    total = np.array([len(a) + len(b) for a, b in zip(first, second, strict=True)])
    return np.where(total == 0, 1.0, (total - differ) / np.maximum(total + differ, 1))


def compare_fingerprints(first: Column | str, second: Column | str) -> Column:
    """What two stored fingerprints tell of their texts, which are not needed.

    ``only_first`` and ``only_second`` are digests of paragraphs that one text
    has and the other lacks; ``complete`` says whether these are all. A missing
    fingerprint is that of an empty text.
    """
    result = pa.struct({"only_first": pa.list_(pa.int64()), "only_second": pa.list_(pa.int64()), "complete": pa.bool_()})
    empty = fingerprints([np.zeros(0, "u8")])[0]

    @F.arrow_udf("struct<only_first: array<bigint>, only_second: array<bigint>, complete: boolean>")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        found, left = recover(subtract(*([x or empty for x in side.to_pylist()] for side in (a, b))))
        return pa.array([{"only_first": one.view("i8"), "only_second": two.view("i8"), "complete": not missing}
                         for (one, two), missing in zip(found, left.tolist(), strict=True)], result)

    return compare(first, second)


def compare_versions(text: Column | str, *others: Column | str) -> Column:
    """A text's ``fingerprint`` and, in ``others``, the ``fingerprint`` and ``likeness`` of each other version of it."""
    version = "struct<fingerprint: string, likeness: double>"

    @F.arrow_udf(f"struct<fingerprint: string, others: array<{version}>>")
    def compare(texts: pa.Array, *versions: pa.Array) -> pa.Array:
        own = [digests(text) for text in strings(texts)]
        own_prints = fingerprints(own)
        prints, likes = [], []
        for column in versions:
            other = [digests(text) for text in strings(column)]
            prints.append(fingerprints(other))
            likes.append(likeness(own, other, (own_prints, prints[-1])).tolist())
        rows = zip(zip(*prints, strict=True), zip(*likes, strict=True), strict=True) if versions else repeat(((), ()))
        return pa.array(
            [{"fingerprint": own_print, "others": [{"fingerprint": a, "likeness": b} for a, b in zip(*row, strict=True)]}
             for own_print, row in zip(own_prints, rows, strict=False)],
            pa.struct({"fingerprint": pa.string(), "others": pa.list_(pa.struct({"fingerprint": pa.string(), "likeness": pa.float64()}))}))

    return compare.asNondeterministic()(text, *others)
