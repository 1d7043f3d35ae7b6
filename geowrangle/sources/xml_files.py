"""Elements of whole XML files that arrive cut into blocks.

A file can be larger than any task may hold, and its blocks end anywhere, also
inside a tag or a comment. Every block is read by a task of its own: a ``<`` only
ever begins markup, comments and the like aside, so blocks are first moved to
begin at one. What a block cannot know, whether it begins inside a comment and
how deep in the document, follows from one small row for each block before it.
Only elements that lie across blocks are put together again in a shuffle.

Files on storage are read by many tasks each: Spark's text reader cuts them into
byte ranges, and every record ends at a ``>``, whatever the range it began in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geowrangle.session import cut_lineage
from geowrangle.sources.xml import parse_elements

#: What ends the text that is not markup: comments, character data and processing instructions. 0 is outside of them.
_CLOSERS = (b"", b"-->", b"]]>", b"?>")
_MARKUP = re.compile(rb"""<(?:(!--)|(!\[CDATA\[)|(\?)|(/)[^>]*>|[^!/?](?:[^"'>]++|"[^"]*+"|'[^']*+')*+>)""")


def _tags(text: bytes, inside: int) -> tuple[list[tuple[int, int, int]], int]:
    """Start, end and change of depth for every tag, and in what the text ends; ``inside`` indexes what it begins in."""
    found, at = [], 0
    while True:
        if inside:
            end = text.find(_CLOSERS[inside], at)
            if end < 0:
                return found, inside
            at, inside = end + len(_CLOSERS[inside]), 0
        for m in _MARKUP.finditer(text, at):
            if m.lastindex and m.lastindex < 4:
                at, inside = m.end(), m.lastindex
                break
            found.append((m.start(), m.end(), -1 if m.lastindex else int(text[m.end() - 2] != ord("/"))))
        else:
            return found, 0


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, and for each thing that it may begin in, what it ends in and how much deeper."""
    for batch in batches:
        ends, steps = [], []
        for text in batch["text"]:  # the tags of one block at a time, as a batch has millions
            found = [(end, sum(step for _, _, step in tags)) for tags, end in (_tags(text.as_py(), inside) for inside in range(len(_CLOSERS)))]
            ends.append([end for end, _ in found])
            steps.append([step for _, step in found])
        yield pa.RecordBatch.from_arrays([batch["file"], batch["offset"], pa.array(ends, pa.list_(pa.int32())), pa.array(steps, pa.list_(pa.int64()))],
                                         ["file", "offset", "ends", "steps"])


def _begins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In what, and how deep, each block begins; summaries come in order."""
    file, inside, depth = None, 0, 0
    for batch in batches:
        found = []
        for name, ends, steps in zip(*(batch[c].to_pylist() for c in ("file", "ends", "steps"))):
            if name != file:
                file, inside, depth = name, 0, 0
            found.append((inside, depth))
            inside, depth = ends[inside], depth + steps[inside]
        yield pa.RecordBatch.from_arrays([batch["file"], batch["offset"], *[pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], []))]],
                                         ["file", "offset", "inside", "depth"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements directly under the root that each block holds, whole or in part.

    ``element`` is where one begins, null if in an earlier block; ``open`` marks
    the one that goes on in the next block.
    """
    for batch in batches:
        rows = []
        for file, offset, text, inside, depth in zip(*(batch[c].to_pylist() for c in ("file", "offset", "text", "inside", "depth"))):
            begin, element = 0, None
            for start, end, step in _tags(text, inside)[0]:
                if depth == 1 and step >= 0:
                    begin, element = start, offset + start
                depth += step
                if depth == 1 and (step < 0 or element == offset + start):
                    rows.append((file, offset, element, False, text[begin:end]))
                    element = None
            if depth > 1:
                rows.append((file, offset, element, True, text[begin:]))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "offset", "element", "open", "text"])


def _joined(parts: str) -> Column:
    """The texts of a group of parts, by offset."""
    return F.expr(f"array_join(transform(array_sort(collect_list(struct(offset, {parts} AS t))), x -> x.t), '')")


def file_elements(blocks: DataFrame) -> DataFrame:
    """The elements directly under the root of XML files: ``file``, ``offset`` of the opening ``<`` in bytes, and ``xml``.

    ``blocks`` has ``file``, ``offset`` in bytes and ``text``; the blocks of a
    file give a well-formed document in UTF-8. Comments outside of elements and
    elements inside comments give nothing.
    """
    in_order = Window.partitionBy("file").orderBy("offset")
    cut = F.instr("text", "<")
    head = F.when(cut > 0, F.expr("left(text, instr(text, '<') - 1)")).otherwise(F.col("text"))
    known = blocks.select("file", "offset", "text").filter("text != ''")
    # A block's text before its first "<" goes to the last block that has one.
    begins = known.select("file", "offset", F.when(cut > 0, F.col("offset") + F.octet_length(head)).alias("own"))
    before = begins.select("file", "offset", F.last("own", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("to"))
    heads = known.select("file", "offset", head.alias("text")).filter("text != ''").join(before, ["file", "offset"]).filter("to is not null")
    rests = known.filter(cut > 0).select("file", (F.col("offset") + F.octet_length(head)).alias("offset"), F.expr("substring(text, instr(text, '<'))").alias("text"))
    tails = heads.groupBy("file", F.col("to").alias("offset")).agg(_joined("text").alias("tail"))
    whole = cut_lineage(rests.join(tails, ["file", "offset"], "left").select(
        "file", "offset", F.concat("text", F.coalesce("tail", F.lit(""))).cast("binary").alias("text")))

    summaries = whole.mapInArrow(_summaries, "file string, offset long, ends array<int>, steps array<long>")
    places = summaries.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(_begins, "file string, offset long, inside long, depth long")
    pieces = cut_lineage(whole.join(places, ["file", "offset"]).mapInArrow(_pieces, "file string, offset long, element long, open boolean, text binary"))

    opened = pieces.filter("open or element is null").groupBy("file", "offset").agg(F.max(F.when(F.col("open"), F.col("element"))).alias("element"))
    goes_on = opened.select("file", "offset", F.last("element", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    parts = pieces.filter("open or element is null").join(goes_on, ["file", "offset"]).select(
        "file", F.coalesce("element", "earlier").alias("element"), "offset", F.col("text"))
    # Parts end at a "<" or at the end of a tag, so each is valid UTF-8.
    split = parts.groupBy("file", "element").agg(_joined("cast(text AS string)").alias("xml"))
    return pieces.filter("not open and element is not null").select("file", "element", F.col("text").cast("string").alias("xml")).unionByName(split).withColumnRenamed("element", "offset")


def write_files(blocks: DataFrame, path: str) -> None:
    """Write each document of ``blocks`` (file, offset, text) as one file in the folder ``path/file=<name>``.

    A file has one writer, which takes its blocks in order and holds one at a
    time. The file gets a space more at its end, after the root element.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, rest, order = None, "", 0
        for batch in batches:
            for name, text in ((f.as_py(), t.as_py()) for f, t in zip(batch["file"], batch["text"])):
                rows = []
                if name != file:
                    if file is not None:
                        rows.append((file, order, rest))
                    file, rest, order = name, "", 0
                *whole, rest = (rest + text).split(" ")
                rows += [(file, order + i, value) for i, value in enumerate(whole)]
                order += len(whole)
                yield _records(rows)
        if file is not None:
            yield _records([(file, order, rest)])

    known = blocks.select("file", "offset", "text").filter("text is not null").repartition("file").sortWithinPartitions("file", "offset")
    known.mapInArrow(records, "file string, order long, value string").sortWithinPartitions("file", "order").select("file", "value").write.partitionBy(
        "file").option("lineSep", " ").text(path)


def _records(rows: list[tuple[str, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.string(), pa.int64(), pa.string()))],
                                      ["file", "order", "value"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each byte range, put together into blocks again; ``within`` counts the bytes before a block in its range."""
    names = ["file", "path", "share", "file_size", "within", "text"]
    last, within = None, 0
    for batch in batches:
        rows = []
        for name, path, share, size, value in zip(*(batch[c].to_pylist() for c in ("file", "path", "share", "file_size", "value"))):
            if (path, share) != last:
                last, within = (path, share), 0
                rows.append(((name, path, share, size, within), []))
            elif not rows:
                rows.append(((name, path, share, size, within), []))
            rows[-1][1].append(value)
            within += len(value.encode()) + 1
        texts = [(*about, ">".join(values) + ">") for about, values in rows]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*texts) if texts else [()] * 6, types)], names)


def read_file_blocks(spark: SparkSession, path: str, share_bytes: int | None = None) -> DataFrame:
    """Files that :func:`write_files` wrote, or others in folders named ``file=<name>``, as blocks: file, offset in bytes, text.

    A large file is shared between tasks that read ``share_bytes`` each, by
    default as much as Spark gives a task. The size changes nothing in the
    elements that :func:`file_elements` finds.
    """
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    raw = spark.read.schema("value string, file string").option("lineSep", ">").text(path)
    rows = raw.select("file", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("share"), F.col("_metadata.file_size").alias("file_size"), "value")
    try:
        spark.conf.set(key, share_bytes or before)
        blocks = cut_lineage(rows.mapInArrow(_gather, "file string, path string, share long, file_size long, within long, text string"))
    finally:
        spark.conf.set(key, before)
    # Every byte is read in one range, so the lengths of the ranges before one tell where it begins.
    shares = blocks.groupBy("path", "share", "file_size").agg(F.sum(F.octet_length("text")).alias("size"))
    whole, earlier = Window.partitionBy("path"), Window.partitionBy("path").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    # The reader leaves out a byte order mark of three bytes.
    mark = F.when(F.col("file_size") - F.sum("size").over(whole) > 1, 3).otherwise(0)
    begins = shares.select("path", "share", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) + mark).alias("begin"))
    return blocks.join(begins, ["path", "share"]).select("file", (F.col("begin") + F.col("within")).alias("offset"), "text")


def scan_files(spark: SparkSession, path: str, share_bytes: int | None = None) -> DataFrame:
    """Nodes, ways and relations directly under the root of the files in ``path``, as they stand there: file, offset, kind, id, xml."""
    found = parse_elements(file_elements(read_file_blocks(spark, path, share_bytes))).filter(F.col("kind").isin("node", "way", "relation"))
    return found.select("file", "offset", "kind", F.trim("e._id").try_cast("bigint").alias("id"), "xml")
