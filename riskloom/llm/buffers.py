"""Flat buffer utilities for vectorized processing of thousands of texts at a time within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are roughly ten times the size of the input text.
BATCH_BYTES = 3 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices that each cost at most ``budget``, excluding their last item."""
    boundaries = [
        *find_run_starts(lengths_to_offsets(costs)[:-1] // budget).tolist(),
        len(costs),
    ]
    return map(slice, boundaries[:-1], boundaries[1:])


class Ragged(NamedTuple):
    """Array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """View a string or binary array as rows of ``dtype``. The array must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index. Arrow copies faster, but has to convert all the offsets first."""
        if 4 * len(indices) > len(self.offsets):
            return Ragged.of_bytes(
                self.to_binary().take(pa.array(indices)), self.values.dtype
            )
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def regroup(self, offsets: np.ndarray) -> "Ragged":
        """Concatenate adjacent rows; ``offsets`` gives the first input row of each output row."""
        return Ragged(self.values, self.offsets[offsets])

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64, copy=False) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class EncodedWords(NamedTuple):
    """Texts dictionary-encoded as indices into ``distinct``, so each word is processed once per batch."""

    distinct: pa.Array
    texts: Ragged


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(pa.array(non_empty)),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``budget`` bytes (or list items) in the given column.

    Rows are never split. A fixed per-row overhead keeps batches of empty rows bounded too.
    """
    pending, pending_size = [], 0
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_fn(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 64
        )
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + budget - pending_size)),
                batch.num_rows,
            )
            pending.append(batch.slice(start, end - start))
            pending_size += offsets[end] - offsets[start]
            start = end
            if pending_size >= budget:
                yield pa.concat_batches(pending)
                pending, pending_size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def pack_row(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a single-row batch, storing NumPy arrays as binary values and Arrow arrays as lists."""
    return pa.record_batch(
        {
            name: (
                pa.array([values.tobytes()], pa.binary())
                if isinstance(values, np.ndarray)
                else pa.ListArray.from_arrays([0, len(values)], values)
            )
            for name, values in columns.items()
        }
    )


def iter_packed_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, pa.Buffer | pa.Array]]:
    """Yield each row created by ``pack_row`` as a dict of zero-copy views."""
    for batch in batches:
        for cells in zip(*batch.columns):
            values = (
                cell.values if pa.types.is_nested(cell.type) else cell.as_buffer()
                for cell in cells
            )
            yield dict(zip(batch.schema.names, values))
