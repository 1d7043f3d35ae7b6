"""Filters of a fixed size that tell frequent items of a corpus apart from rare ones.

An item has a slot in the filter, given by a hash. A slot passes if all items
in it together occur often enough, so every frequent item passes and, while the
filter is not crowded, few others do. Operators use it to shuffle less; what
passes is then counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Slots of a filter, one bit each: 16 MB, whatever the corpus.
SLOTS = 1 << 27
#: Slots are counted in blocks of this many, so that two bytes name a slot in its block.
_BLOCK = 1 << 16
#: Items that a task gathers before it sends them.
_HELD = 4_000_000

_SCHEMA = "block long, bits binary"


def passes(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot passes."""
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def frequent_slots(rows: DataFrame, slots: Callable[[pa.RecordBatch], Iterator[np.ndarray]], min_count: int) -> np.ndarray:
    """The filter of all items that ``slots`` finds in the rows; slots with ``min_count`` items pass.

    Items travel in blocks, two bytes each, and a slot no more than
    ``min_count`` times at once. The driver gets one bit for each slot.
    """
    def blocks(held: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate(held))
        found = found[np.append(np.ones(min(min_count, len(found)), bool), found[min_count:] != found[:-min_count])]
        block, at = np.unique(found // _BLOCK, return_index=True)
        data = (found % _BLOCK).astype("<u2")
        offsets = pa.py_buffer(np.append(at * 2, len(data) * 2).astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(block), pa.Array.from_buffers(pa.binary(), len(block), [None, offsets, pa.py_buffer(data)])], ["block", "bits"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.int64)], 0
        for batch in batches:
            for found in slots(batch):
                held.append(found)
                size += len(found)
                if size > _HELD:
                    yield blocks(held)
                    held, size = held[:1], 0
        yield blocks(held)

    def row(block: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([np.packbits(counts >= min_count, bitorder="little").tobytes()])], ["block", "bits"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts = None, None
        for batch in batches:
            for now, data in zip(batch["block"].to_pylist(), batch["bits"]):
                if now != block:
                    if block is not None:
                        yield row(block, counts)
                    block, counts = now, np.zeros(_BLOCK, np.int64)
                counts += np.bincount(np.frombuffer(data.as_buffer(), "<u2"), minlength=_BLOCK)
        if block is not None:
            yield row(block, counts)

    found = rows.mapInArrow(send, _SCHEMA).repartition("block").sortWithinPartitions("block").mapInArrow(tally, _SCHEMA).toArrow()
    bits = np.zeros((SLOTS // _BLOCK, _BLOCK // 8), np.uint8)
    for block, data in zip(found["block"].to_pylist(), found["bits"].to_pylist()):
        bits[block] = np.frombuffer(data, np.uint8)
    return bits.reshape(-1)
