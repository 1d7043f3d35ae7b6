"""Removes every passage of a given length that stands anywhere else too, byte for byte.

The suffixes of many texts are sorted column by column. Each round adds one
byte to every text, from right to left: the order of the suffixes so far,
sorted again by the new byte alone, is the order of the longer suffixes, and
the lengths of their common prefixes follow from those of the round before.
Where neighbours share a whole passage, it is repeated.

So that equal passages meet in one task, texts are cut into pieces. A passage
belongs to the smallest hash of the short strings in it, its anchor; passages
in a row with one anchor are one piece, and equal passages have equal anchors
at the same place. Pieces stand in columns by their anchors, so a round
compares only passages that may be equal. Texts meet other texts only where
anchors are repeated; copies of a piece are counted, and one of them is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geowrangle.llm.filters import SLOTS, frequent_slots, passes
from geowrangle.llm.texts import raw_bytes, run_sums, slices, spans, starts
from geowrangle.session import cut_lineage
from geowrangle.sources.tables import read_table

LENGTH = 200
#: Bytes of an anchor.
ANCHOR = 32
#: Different pieces of one anchor that are sorted together; the passages of more are compared by their hashes.
MAX_PIECES = 50_000

#: Bytes of text that a task works on at a time; longer texts are taken in parts.
_SLICE = 1 << 20
#: Pieces that a task sorts at a time, unless one anchor alone has more.
_SORTED = 20_000

_BASE = 0x9E3779B97F4A7C15
_PIECES = "doc long, start long, n int, at int, times long, anchor long, piece long"


def _anchor_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on."""
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers))
    found = (sums[size:] - sums[:-size]) * inverse[: len(data) - size + 1]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    n, size = len(values) - width + 1, 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def _cut(data: np.ndarray, at: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of the texts that begin at ``at``: first passage, number of passages, place of the anchor, and its hash."""
    width = length - ANCHOR + 1
    for low in range(0, int(at[-1]) - length + 1, _SLICE):
        high = min(low + _SLICE, int(at[-1]) - length + 1)
        hashes = _anchor_hashes(data[low : high + length - 1], ANCHOR)
        least = _least(hashes, width)
        place = np.arange(low, high)
        whole = place + length <= at[np.searchsorted(at, place, "right")]
        new = whole.copy()
        # An anchor ends where it is no longer inside, or where a smaller one comes in.
        new[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (hashes[: high - low - 1] == least[:-1])
        begin = np.flatnonzero(new)
        if not len(begin):
            continue
        ends = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + 1
        # A smaller anchor comes in as the last string of a passage; others are looked for.
        anchor = np.full(len(begin), width - 1)
        other = np.flatnonzero((begin == 0) | ~whole[begin - 1] | (least[begin] >= least[begin - 1]))
        for part in np.array_split(other, len(other) // 4096 + 1):
            rows = np.lib.stride_tricks.sliding_window_view(hashes, width)[begin[part]]
            anchor[part] = (rows == least[begin[part], None]).argmax(1)
        yield begin + low, ends - begin, anchor, least[begin]


def _pieces(batch: pa.RecordBatch, length: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pieces whose anchors pass the filter; pieces that repeat one after another are one row with their number."""
    data, at = raw_bytes(batch["text"])
    view, doc = memoryview(data), batch["doc"].to_numpy()
    for begin, n, anchor, key in _cut(data, at, length):
        kept = np.flatnonzero(passes(bits, (key % np.uint64(SLOTS)).astype(np.int64)))
        begin, n, anchor, key = begin[kept], n[kept], anchor[kept], key[kept]
        piece = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(begin.tolist(), (begin + n + length - 1).tolist())], np.uint64)
        text = np.searchsorted(at, begin, "right") - 1
        again = np.append(False, (piece[1:] == piece[:-1]) & (n[1:] == n[:-1]) & (begin[1:] == begin[:-1] + n[:-1]) & (text[1:] == text[:-1]))[: len(begin)]
        first = np.flatnonzero(~again)
        columns = [doc[text[first]], begin[first] - at[text[first]], n[first].astype(np.int32), anchor[first].astype(np.int32), np.diff(first, append=len(begin)),
                   key[first].view(np.int64), piece[first].view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _PIECES.split(", ")])


def repeated_columns(texts: pa.Array, n: np.ndarray, anchor: np.ndarray, length: int) -> np.ndarray:
    """Which passages of the pieces are repeated: a row for each piece, a column for each place before the anchor.

    ``n`` is the number of passages in each piece, ``anchor`` the place of its anchor.
    """
    width, (data, at) = length - ANCHOR + 1, raw_bytes(texts)
    size, pieces = np.diff(at), len(n)
    # No text in UTF-8 holds the byte 255, which fills what a piece does not cover.
    table = np.full((width - 1 + length, pieces), 255, np.uint8)
    table[spans(width - 1 - anchor, size), np.repeat(np.arange(pieces), size)] = data[: at[-1]]
    order, differ = np.arange(pieces), np.full(pieces + 1, len(table), np.int32)
    found = np.zeros((width, pieces), bool)
    for column in range(len(table) - 1, -1, -1):
        byte = table[column][order]
        moved = np.argsort(byte, kind="stable")
        same = np.flatnonzero(byte[moved[1:]] == byte[moved[:-1]])
        # Two suffixes share what all suffixes between them shared before.
        between = np.column_stack((moved[same] + 1, moved[same + 1] + 1)).reshape(-1)
        shared = np.minimum.reduceat(differ, between)[::2] if len(same) else differ[:0]
        differ[:] = column
        differ[same + 1] = shared
        order = order[moved]
        if column < width:
            equal = differ >= column + length
            found[column, order] = equal[:-1] | equal[1:]
    column = np.arange(width)[:, None]
    return (found & (column >= width - 1 - anchor) & (column < width - 1 - anchor + n)).T


def _often_and_rest(rows: DataFrame, found: DataFrame, by: list[str], count: str, all_rows: int) -> DataFrame:
    """Rows that occur in ``found``. Keys of more than a thousandth of all rows, at most a thousand, are broadcast and not shuffled."""
    often = F.broadcast(found.filter(F.col(count) > all_rows / 1000).select(*by))
    rest = found.filter(F.col(count) <= all_rows / 1000).select(*by)
    return rows.join(often, by, "left_semi").union(rows.join(often, by, "left_anti").join(rest, by, "left_semi"))


def repeated_spans(texts: DataFrame, length: int = LENGTH, max_pieces: int = MAX_PIECES) -> DataFrame:
    """Where the texts hold repeated passages: ``doc``, first byte ``begin`` and ``end`` behind the last one; spans may overlap.

    ``texts`` has ``doc``, a number for each text, and ``text``. Rows with the
    same ``doc`` are copies of one text.
    """
    spark = texts.sparkSession
    texts = texts.filter(F.octet_length("text") >= length)

    def anchors(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        for batch in slices([rows], "text", _SLICE):
            for *_, key in _cut(*raw_bytes(batch["text"]), length):
                yield (key % np.uint64(SLOTS)).astype(np.int64)

    bits = spark.sparkContext.broadcast(frequent_slots(texts, anchors, 2))
    pieces = cut_lineage(texts.mapInArrow(
        lambda batches: (rows for batch in slices(batches, "text", _SLICE) for rows in _pieces(batch, length, bits.value)), _PIECES))
    all_rows = pieces.count()
    each = cut_lineage(pieces.groupBy("anchor", "piece").agg(F.sum("times").alias("copies"), F.min(F.struct("doc", "start", "n", "at")).alias("one")))
    copied = _often_and_rest(pieces, each.filter("copies > 1"), ["anchor", "piece"], "copies", all_rows)
    whole = copied.select("doc", F.col("start").alias("begin"), (F.col("start") + F.col("n") * F.col("times") + (length - 1)).alias("end"))

    # Different pieces of one anchor may still share some passages.
    shared = each.groupBy("anchor").agg(F.count("*").alias("pieces")).filter("pieces > 1")
    wanted = each.join(shared, "anchor").select("one.*", "anchor", "copies", (F.col("pieces") > max_pieces).alias("many"))
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "at", "anchor", "copies", "many")).alias("wanted"))
    cut = cut_lineage(texts.select("doc", F.col("text").cast("binary").alias("text")).join(lists, "doc").select("doc", "text", F.explode("wanted").alias("w")).select(
        "doc", "w.*", F.expr(f"substring(text, cast(w.start + 1 AS int), w.n + {length - 1})").alias("text")))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= _SORTED:
                rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                key = rows["anchor"].to_numpy()
                last = int(np.searchsorted(key, key[-1]))
                if last:
                    yield spans_of(rows.slice(0, last))
                held = [rows.slice(last)]
        if held and sum(b.num_rows for b in held):
            yield spans_of(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    def spans_of(rows: pa.RecordBatch) -> pa.RecordBatch:
        n, anchor = rows["n"].to_numpy().astype(np.int64), rows["at"].to_numpy().astype(np.int64)
        found = np.pad(repeated_columns(rows["text"], n, anchor, length), ((0, 0), (1, 1)))
        piece, first = np.nonzero(found[:, 1:] & ~found[:, :-1])
        last = np.nonzero(found[:, :-1] & ~found[:, 1:])[1]
        zero = rows["start"].to_numpy()[piece] + anchor[piece] - (length - ANCHOR)
        return pa.RecordBatch.from_arrays([rows["doc"].take(pa.array(piece)), pa.array(zero + first), pa.array(zero + last - 1 + length)], ["doc", "begin", "end"])

    spans_schema = "doc long, begin long, end long"
    few = cut.filter("not many").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, spans_schema)
    passages = cut.filter("many").select("doc", "start", "text", F.explode(F.expr("sequence(0, n - 1)")).alias("step")).select(
        "doc", (F.col("start") + F.col("step")).alias("begin"), F.expr(f"substring(text, step + 1, {length})").alias("p")).select(
        "doc", "begin", F.xxhash64("p").alias("a"), F.xxhash64(F.lit(1), "p").alias("b"))
    counts = passages.groupBy("a", "b").agg(F.count("*").alias("n")).filter("n > 1")
    many = _often_and_rest(passages, counts, ["a", "b"], "n", all_rows).select("doc", "begin", (F.col("begin") + length).alias("end"))
    return whole.union(few).union(many)


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without the bytes of any passage of ``length`` bytes that also begins anywhere else.

    "Anywhere" is in any document, the same one included, and passages may
    overlap; all copies go, the first one too. Returns struct ``row`` (the input
    row), ``kept`` (the bytes that remain, which may cut a character),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of gaps. A null text
    counts as empty; a row that occurs several times is as many copies.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
    found = repeated_spans(keyed.select("doc", "row.text"), length).groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    rows = keyed.join(found, "doc", "left").select("row", F.coalesce("row.text", F.lit("")).alias("text"), "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = raw_bytes(batch["text"])
            of = starts(pc.fill_null(pc.list_value_length(batch["spans"]), 0).to_numpy(zero_copy_only=False))
            begin, end = (x.to_numpy(zero_copy_only=False) for x in batch["spans"].flatten().flatten())
            base = np.repeat(at[:-1], np.diff(of))
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, base + begin, 1)
            np.add.at(change, base + end, -1)
            gone = np.cumsum(change[:-1])[: at[-1]] > 0
            opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
            opens[at[:-1][at[:-1] < at[-1]]] |= gone[at[:-1][at[:-1] < at[-1]]]
            removed = run_sums(gone, at)
            kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(starts(np.diff(at) - removed).astype(np.int32)), pa.py_buffer(data[: at[-1]][~gone])])
            yield pa.RecordBatch.from_arrays([batch["row"], kept, *[pa.array(x.astype(np.int64)) for x in (np.diff(at), removed, run_sums(opens, at))]],
                                             ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = T.StructType([rows.schema["row"], T.StructField("kept", T.BinaryType()), *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]])
    return rows.mapInArrow(remove, schema)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without repeated passages: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    left = drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
