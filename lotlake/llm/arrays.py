"""Vectorised NumPy helpers for processing variable-length rows without a Python loop over their values."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

type Arrays = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def grouped(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> Self:
        """Group values into rows by ``row_indices``, preserving their order within each row."""
        order = np.argsort(
            row_indices.astype(np.min_scalar_type(num_rows)), kind="stable"
        )
        return cls(
            values[order], sizes_to_bounds(np.bincount(row_indices, minlength=num_rows))
        )

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
    ) -> Self:
        """View a binary or string column without nulls as rows of ``dtype``."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> Self:
        return type(self)(values, self.bounds)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, row_indices: np.ndarray) -> Self:
        starts = self.bounds[row_indices]
        sizes = self.bounds[row_indices + 1] - starts
        return type(self)(
            self.values[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)
        )

    def distinct(self) -> Self:
        """Return each row's distinct values in ascending order."""
        sorted_rows, is_run_start = self._sorted_runs()
        return sorted_rows.where(is_run_start)

    def counted(self) -> tuple[Self, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows, is_run_start = self._sorted_runs()
        return sorted_rows.where(is_run_start), np.diff(
            np.flatnonzero(is_run_start), append=len(is_run_start)
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def _sorted_runs(self) -> tuple[Self, np.ndarray]:
        """Return a copy with each row sorted, and a mask of where each run of equal values starts within a row."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_run_start = run_starts(sorted_rows.values)
        is_run_start[self.bounds[:-1][self.sizes > 0]] = True
        return sorted_rows, is_run_start


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    is_nonempty = np.diff(bounds) > 0
    nonempty_sums = np.add.reduceat(values, bounds[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def count_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each key's frequency, or the sum of its ``counts`` if given."""
    codes, distinct_keys = pd.factorize(keys)
    return distinct_keys, np.bincount(codes, counts, len(distinct_keys)).astype(
        np.int64
    )


def rebatch(batches: Iterable[Arrays], min_size: int) -> Iterator[Arrays]:
    """Concatenate tuples of parallel arrays into batches of at least ``min_size`` values. The last may be smaller."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += len(batch[0])
        if buffered_size >= min_size:
            combined = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            buffered_size = 0
            yield combined
    if buffered_size:
        yield tuple(map(np.concatenate, zip(*buffer)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
