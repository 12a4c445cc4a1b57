"""Build and read Arrow columns inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


#: Rows that are turned into Python objects at once.
SLICE = 256


def strings(column: pa.Array) -> Iterator[str]:
    """The column's texts; null counts as empty."""
    for at in range(0, len(column), SLICE):
        yield from (value or "" for value in column.slice(at, SLICE).to_pylist())


def encoded(column: pa.Array) -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes; null counts as empty."""
    column = column.cast(pa.binary())
    for at in range(0, len(column), SLICE):
        yield from (value or b"" for value in column.slice(at, SLICE).to_pylist())


def list_column(parts: Iterable[bytes], dtype: str) -> pa.ListArray:
    """A list column whose rows are the little-endian numbers held in ``parts``."""
    held, ends = bytearray(), [0]
    for part in parts:
        held += part
        ends.append(len(held))
    values = np.frombuffer(held, dtype)
    return pa.ListArray.from_arrays(pa.array(np.array(ends) // values.itemsize, pa.int32()), pa.array(values))


def list_rows(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Each row of a list column of numbers as an array; a null row is empty."""
    values = column.values.to_numpy(zero_copy_only=False)
    ends = column.offsets.to_numpy()
    return (values[start:end] for start, end in zip(ends, ends[1:], strict=False))
