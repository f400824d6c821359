"""Variable-length rows stored in one flat NumPy array, for vectorized processing of text batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Intermediate arrays are many times larger than the input text. Small slices keep them in the CPU cache.
SLICE_VALUES = 1 << 17
SLICE_ROWS = 1 << 11


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`. Offsets run from 0 to `len(values)`."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8) -> "Ragged":
        """Return a view of an Arrow string or binary column, which must not contain nulls."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return Ragged(np.empty(0, dtype), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    @staticmethod
    def with_lengths(values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into rows of the given lengths."""
        return Ragged(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @staticmethod
    def stack(parts: Iterable["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays, in order."""
        parts = list(parts)
        values = [part.values for part in parts]
        lengths = [part.lengths for part in parts]
        return Ragged.with_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows_of_values(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def slices(self, max_values: int = SLICE_VALUES) -> Iterator["Ragged"]:
        """Yield one or more slices of whole rows. Only a single-row slice can exceed `max_values`."""
        start = 0
        while True:
            max_end = int(self.rows_at(self.offsets[start] + max_values))
            end = min(max(max_end, start + 1), start + SLICE_ROWS, len(self))
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = end
            if start == len(self):
                return

    def translate(self, table: bytes) -> "Ragged":
        """Map every byte through a 256-entry lookup table."""
        return Ragged(
            np.frombuffer(self.values.tobytes().translate(table), np.uint8),
            self.offsets,
        )

    def select(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.select(is_first[:-1])

    def sums(self, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Sum each row independently, so floating-point rounding does not depend on other rows."""
        sums = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array that `of` can read back."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def enumerate_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with j < counts[i], in order, as two arrays."""
    outer = np.repeat(np.arange(len(counts)), counts)
    return outer, np.arange(len(outer)) - (np.cumsum(counts) - counts)[outer]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
