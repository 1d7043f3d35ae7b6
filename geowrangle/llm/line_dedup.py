"""Removes repeated runs of lines, found in a suffix array over line ids.

Every line that is not blank becomes an id, and every document a sequence of
ids. Prefix doubling ranks the suffixes of all sequences by their first 1, 2,
4, ... lines: the rank for twice the length orders the pairs of ranks of two
neighbouring blocks. Two suffixes share a prefix of n lines if the ranks of the
two blocks that cover those n lines agree; suffixes that share at least the
shortest run worth removing form an interval of the suffix array, and all but
the first suffix of an interval begin a later copy. Longer repeated runs are
unions of such prefixes, so doubling ends at the longest of the shortest runs,
and suffixes whose block occurs once leave early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geowrangle.llm.texts import starts
from geowrangle.session import cut_lineage
from geowrangle.sources.tables import read_table

#: A repeated run of lines is removed if it has so many characters, spaces around lines not counted.
MIN_CHARS = 60

#: Runs of lines that make up more than one in so many of all repeated rows are joined by broadcast; there are fewer than this.
FREQUENT = 10_000

_LINES = "doc_id long, doc long, pos int, line int, a long, b long, n int, last int, more boolean"
_PLACE = ("doc_id", "doc", "pos")


def _shortest_runs(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Lines that are not blank, each with the shortest run from it on that is long enough.

    ``pos`` counts these lines in their document; ``n`` is the number of lines in
    the run (0: the document ends before), and ``line`` to ``last`` are the lines
    that go with it, counted with the blank ones. Rows with ``more`` add the shortest runs up to a line, where they
    differ; with both, every long-enough run is a union of shortest runs.
    """
    for batch in batches:
        lines_in = pc.list_value_length(batch["lines"]).to_numpy(zero_copy_only=False)
        of = starts(lines_in)
        a, b, size = (x.to_numpy(zero_copy_only=False) for x in batch["lines"].flatten().flatten())
        doc = np.repeat(np.arange(len(of) - 1), np.diff(of))
        line = np.arange(of[-1]) - of[:-1][doc]
        real = size > 0
        doc, line, a, b, size, of = doc[real], line[real], a[real], b[real], size[real], starts(real)[of]
        # Blank lines belong to the line before them, those at the start of a document to its first line.
        total, here = starts(size), np.arange(len(size))
        line[np.isin(here, of[:-1])] = 0
        until = np.append(line[1:], 0) - 1
        filled = of[1:] > of[:-1]
        until[of[1:][filled] - 1] = lines_in[filled] - 1
        end = np.searchsorted(total, total[:-1] + min_chars)
        ahead = np.where(end <= of[1:][doc], end - here, 0)
        begin = np.searchsorted(total, total[1:] - min_chars, "right") - 1
        upto = np.flatnonzero((begin >= of[:-1][doc]) & (ahead[begin] != here + 1 - begin))
        at, n = np.concatenate((here, begin[upto])), np.concatenate((ahead, upto + 1 - begin[upto]))
        columns = [batch["doc_id"].take(pa.array(doc[at])), batch["doc"].take(pa.array(doc[at])), at - of[:-1][doc[at]], line[at], a[at], b[at],
                   n, until[at + np.maximum(n, 1) - 1] if len(at) else n, np.arange(len(at)) >= len(here)]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) if isinstance(c, np.ndarray) else c for c, t in zip(columns, types)],
                                         [x.split()[0] for x in _LINES.split(", ")])


def _place() -> Column:
    """Where a row stands in the corpus: by document id, null last, then by text and line."""
    return F.struct(F.col("doc_id").isNull(), *_PLACE)


def _intervals(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Groups of suffixes that share the prefix named by the columns ``by``, with the first place and number of rows of each; single suffixes go."""
    return (suffixes.groupBy(*by).agg(F.min(_place()).alias("first"), F.max(_place()).alias("final"), F.count(F.lit(1)).alias("rows"))
            .filter("first != final").drop("final"))


def _ranks(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Intervals with a rank in the order of their names."""
    return _intervals(suffixes, by).orderBy(*by).withColumn("rank", F.monotonically_increasing_id())


def _in_intervals(suffixes: DataFrame, intervals: DataFrame, by: list[str]) -> DataFrame:
    """Each suffix with its interval; suffixes outside of all go.

    A line may make up a third of the corpus. Suffixes of such intervals stay in
    their tasks and only the others are shuffled.
    """
    intervals = cut_lineage(intervals)
    least = (intervals.agg(F.sum("rows")).first()[0] or 0) / FREQUENT
    frequent, others = (intervals.filter(x).drop("rows") for x in (F.col("rows") > least, F.col("rows") <= least))
    frequent = F.broadcast(frequent)
    return suffixes.join(frequent, by).unionByName(suffixes.join(frequent, by, "left_anti").join(others, by))


def later_copies(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Runs of lines that stood earlier: ``doc`` (a hash of doc_id and text), first ``line`` and ``last`` line, from 0."""
    listed = docs.filter("text is not null").select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.expr(
        "transform(split(text, '\n'), x -> trim(BOTH ' \t\r' FROM x))").alias("lines"))
    hashed = listed.withColumn("lines", F.expr("transform(lines, x -> struct(xxhash64(x) AS a, xxhash64(1, x) AS b, length(x) AS size))"))
    lines = cut_lineage(hashed.mapInArrow(lambda batches: _shortest_runs(batches, min_chars), _LINES))
    found = cut_lineage(_in_intervals(lines, _ranks(lines, ["a", "b"]), ["a", "b"]).drop("a", "b"))
    copies = found.filter("n = 1").filter(_place() > F.col("first")).select("doc", "line", "last")
    runs = found.filter("n > 1").select(*_PLACE, "n", "line", "last")
    longest = runs.agg(F.max("n")).first()[0] or 1
    blocks, size = found.filter("not more").select(*_PLACE, "rank").distinct(), 1
    while size < longest:
        # The two blocks at the ends of a run cover it, so their ranks name its lines.
        ends = blocks.select("doc", F.col("pos").alias("end"), F.col("rank").alias("end_rank"))
        named = cut_lineage(runs.filter((F.col("n") > size) & (F.col("n") <= 2 * size)).withColumn("end", F.col("pos") + F.col("n") - size)
                            .join(blocks.select("doc", "pos", "rank"), ["doc", "pos"]).join(ends, ["doc", "end"]))
        by = ["n", "rank", "end_rank"]
        copies = copies.union(_in_intervals(named, _intervals(named, by), by).filter(_place() > F.col("first")).select("doc", "line", "last"))
        next_block = Window.partitionBy("doc").orderBy("pos").rangeBetween(size, size)
        pairs = blocks.withColumnRenamed("rank", "left").withColumn("right", F.max("left").over(next_block)).filter("right is not null")
        size *= 2
        if size < longest:
            blocks = cut_lineage(_in_intervals(pairs, _ranks(pairs, ["left", "right"]), ["left", "right"]).select(*_PLACE, "rank"))
    return copies


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents without the later copies of repeated runs of lines.

    A run counts as repeated if its lines, without the spaces around them, have
    ``min_chars`` characters in total and stood before, in the same document or
    in one with a smaller ``doc_id`` (null comes last). Blank lines go or
    stay with the line before them. Returns struct ``row`` (the input row with the shortened
    ``text``) and ``removed_lines``. A null text stays null and an empty one
    empty; a document that only repeats others keeps an empty text; a row that
    occurs several times is one document and gets the same text each time.
    """
    gone = (later_copies(docs.select("doc_id", "text"), min_chars).select("doc", F.explode(F.sequence("line", "last")).alias("line"))
            .groupBy("doc").agg(F.collect_set("line").alias("gone")))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc")).join(gone, "doc", "left")
    # The lambda holds the split text, so that it is split once and not for each line.
    left = F.expr("""CASE WHEN gone IS NULL THEN row.text ELSE transform(array(split(row.text, '\n')), lines -> array_join(transform(
        array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\n'))[0] END""")
    return rows.select(F.col("row").withField("text", left).alias("row"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of repeated lines: doc_id, text, removed_lines."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("row.*", "removed_lines")
