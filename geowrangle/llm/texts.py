"""Arrow helpers for operators that read whole texts in batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at a time, unless one text alone is longer.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each piece take about ``size`` bytes at most.

    When they are through, memory that Arrow keeps for later goes back, as a worker may wait long for its next task.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def starts(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs of the given lengths, with the total at the end."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def spans(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices begin[i], begin[i] + 1, ... of every run, one run after another."""
    at = starts(lengths)
    return np.arange(at[-1], dtype=np.int64) + np.repeat(begin - at[:-1], lengths)


def run_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over consecutive runs that start at the offsets ``at``."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[at[1:]] - total[at[:-1]]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space of all texts in a row, and the offset where each text starts.

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    at = starts(real.to_numpy(zero_copy_only=False))[starts(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]
    return words.filter(real), at


def distinct(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, and the index among them of each value."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array in a row, and the offset where each value starts."""
    values = pa.concat_arrays([values])
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] if len(offsets) else 0 :]
    return data, (offsets - offsets[0]).astype(np.int64) if len(offsets) else np.zeros(1, np.int64)
