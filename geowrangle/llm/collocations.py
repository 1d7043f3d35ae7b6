"""Mines phrases whose words occur together more often than their parts suggest.

Counts are kept as sorted streams, and no table of phrases is ever held whole.
One large sort brings every run of up to five words into order, so that equal
beginnings stand together and a sweep counts all of them at once. The frequent
phrases then stand in two streams: in the order of their words, where the
beginnings of a phrase come before it, and in the order of their reversed
words, where its endings do. A sweep of each keeps only the chain of phrases
that lead to the current one, and a merge join of both gives each phrase the
counts of its left parts, its right parts and its extensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geowrangle.llm.filters import SLOTS, frequent_slots, passes
from geowrangle.llm.texts import raw_bytes, slices, spans, starts
from geowrangle.session import cut_lineage
from geowrangle.sources.tables import read_table

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: Language of texts that name none.
UNKNOWN = "und"

#: Bytes of text that a task counts at a time.
_SLICE = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
_BREAKS = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_BLANKS = np.isin(_BYTES, np.frombuffer(b" \t", np.uint8))

_COUNTS = "lang string, phrase string, words int, n long"


def _words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts in a row, each with a space behind it; the text of each, and whether the next one follows it in its piece."""
    data, at = raw_bytes(pc.fill_null(batch["text"], ""))
    data = data[: at[-1]]
    inside = ~(_BREAKS | _BLANKS)[data]
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    begin = np.flatnonzero(inside & (first[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (first[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    size = end - begin + 1
    offsets = starts(size)
    kept = np.append(_LOWER[data], np.uint8(0))[spans(begin, size)]
    kept[offsets[1:] - 1] = ord(" ")
    words = pa.Array.from_buffers(pa.string(), len(begin), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(kept)])
    text = np.searchsorted(at, begin, "right") - 1
    piece = np.searchsorted(np.flatnonzero(_BREAKS[data]), begin)
    follows = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False)[: len(begin)]
    return words, text, follows


def _slots(langs: pa.Array, phrases: pa.Array) -> np.ndarray:
    """The bit of the filter that stands for each phrase of a language."""
    power = np.uint64(0x9E3779B97F4A7C15)
    total = np.zeros(len(phrases), np.uint64)
    for values in (langs, phrases):
        encoded = values.dictionary_encode()
        data, at = raw_bytes(encoded.dictionary)
        data = data[: at[-1]]
        with np.errstate(over="ignore"):
            weight = np.cumprod(np.full(int(np.diff(at).max(initial=0)), power, np.uint64))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * weight[spans(np.zeros(len(at) - 1, np.int64), np.diff(at))], dtype=np.uint64)))
            total = total * power + (sums[at[1:]] - sums[at[:-1]])[encoded.indices.to_numpy(zero_copy_only=False)]
    return ((total ^ (total >> np.uint64(32))) * power >> np.uint64(20)).astype(np.int64) % SLOTS


def _filter(frequent: DataFrame) -> np.ndarray:
    """The bits of all frequent phrases. At most one row for each 64 bits reaches the driver."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_slots(batch["lang"], batch["phrase"]))], ["slot"])

    rows = frequent.select("lang", "phrase").mapInArrow(slots, "slot long").groupBy(F.expr("slot div 64").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")).toArrow()
    bits = np.zeros(SLOTS // 64, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint8)


def _summed(lang: pa.Array, phrase: pa.Array, words: int) -> pa.RecordBatch:
    """Each phrase of a language once, with its count."""
    table = pa.table({"lang": lang, "phrase": phrase, "words": pa.repeat(pa.scalar(words, pa.int32()), len(phrase))})
    summed = table.group_by(["lang", "phrase", "words"], use_threads=False).aggregate([([], "count_all")])
    return summed.rename_columns(["lang", "phrase", "words", "n"]).combine_chunks().to_batches()[0]


def _word_counts(texts: DataFrame, min_count: int) -> DataFrame:
    """How often each frequent word occurs in each language, and, under a null, all others together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            found, text, _ = _words(batch)
            if len(found):
                yield _summed(batch["lang"].take(pa.array(text)), found, 1)

    each = texts.mapInArrow(count, _COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return each.groupBy("lang", F.when(F.col("n") >= min_count, F.col("phrase")).alias("phrase"), "words").agg(F.sum("n").alias("n"))


def _pair_filter(texts: DataFrame, words: np.ndarray, min_count: int) -> np.ndarray:
    """The filter of frequent pairs of words that pass the filter ``words``."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def pairs(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        for batch in slices([rows], "text", _SLICE):
            found, text, follows = _words(batch)
            lang = batch["lang"].take(pa.array(text))
            real = np.append(passes(shared.value, _slots(lang, found)), False)
            first = np.flatnonzero(real[:-1] & real[1:] & follows)
            yield _slots(lang.take(pa.array(first)), pc.binary_join_element_wise(found.take(pa.array(first)), found.take(pa.array(first + 1)), ""))

    return frequent_slots(texts, pairs, min_count)


def _long_phrases(texts: DataFrame, pairs: np.ndarray, min_count: int) -> DataFrame:
    """Frequent phrases of two and more words, counted in one sorted stream.

    Each word begins a run of up to ``MAX_WORDS`` words, as long as its pairs
    pass the filter. In sorted order, runs with a common beginning stand together.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            found, text, follows = _words(batch)
            at = np.flatnonzero(follows)
            goes_on = np.zeros(len(found) + MAX_WORDS, bool)
            goes_on[at] = passes(shared.value, _slots(batch["lang"].take(pa.array(text[at])), pc.binary_join_element_wise(found.take(pa.array(at)), found.take(pa.array(at + 1)), "")))
            begin = np.flatnonzero(goes_on)
            parts, more = [found.take(pa.array(begin))], np.ones(len(begin), bool)
            for step in range(1, MAX_WORDS):
                more &= goes_on[begin + step - 1]
                parts.append(found.take(pa.array(np.where(more, begin + step, 0), mask=~more)))
            if len(begin):
                yield _summed(batch["lang"].take(pa.array(text[begin])), pc.binary_join_element_wise(*parts, "", null_handling="skip"), 0)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, at = raw_bytes(batch["phrase"])
            data = data[: at[-1]]
            ends = np.flatnonzero(data == ord(" ")) + 1
            word_of = np.searchsorted(ends, at, "right")  # the number of words before each run
            words = pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(starts(np.diff(ends, prepend=0)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
            ids = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            size, n = np.diff(word_of), batch["n"].to_numpy()
            lang = batch["lang"].dictionary_encode().indices.to_numpy(zero_copy_only=False)
            new = np.append(True, lang[1:] != lang[:-1])
            for k in range(1, MAX_WORDS + 1):
                word = np.where(size >= k, ids[np.minimum(word_of[:-1] + k - 1, len(ids) - 1)], -1)
                new = new | np.append(True, word[1:] != word[:-1])
                if k < 2:
                    continue
                begin = np.flatnonzero(new)
                total = np.add.reduceat(n, begin)
                # The first and last group may go on in the batches around this one.
                sure = total >= min_count
                sure[[0, -1]] = True
                begin, total = begin[sure & (size[begin] >= k)], total[sure & (size[begin] >= k)]
                length = ends[word_of[begin] + k - 1] - at[begin]
                phrase = pa.Array.from_buffers(pa.string(), len(begin), [None, pa.py_buffer(starts(length).astype(np.int32)), pa.py_buffer(data[spans(at[begin], length)])])
                yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(begin)), phrase, pa.array(np.full(len(begin), k, np.int32)), pa.array(total)],
                                                 ["lang", "phrase", "words", "n"])

    stream = texts.mapInArrow(runs, _COUNTS).drop("words").repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
    return stream.mapInArrow(sweep, _COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``MAX_WORDS`` words that occur ``min_count`` times in a language, and the words of each language.

    ``texts`` has ``lang`` and ``text``. A space stands behind every word of a
    phrase. A phrase cannot be more frequent than its words and pairs, so long
    ones are only counted where a small filter lets their pairs pass.
    """
    enough = F.col("n") >= min_count
    every_word = cut_lineage(_word_counts(texts, min_count))
    words = every_word.filter("phrase is not null")
    longer = _long_phrases(texts, _pair_filter(texts, _filter(words), min_count), min_count).filter(enough)
    return cut_lineage(words.union(longer)), every_word.groupBy("lang").agg(F.sum("n").alias("total"))


def _step(chain: list[tuple[str, str, int]], lang: str, phrase: str, n: int) -> None:
    """Go on to the next phrase of a sorted stream: keep what it begins with, and add it."""
    while chain and not (chain[-1][0] == lang and phrase.startswith(chain[-1][1])):
        chain.pop()
    chain.append((lang, phrase, n))


def _part_counts(phrases: DataFrame, order: str, parts: str) -> DataFrame:
    """Adds the counts of the first 1, 2, ... words of the phrases in the column ``order``, each phrase's own last."""
    stream = cut_lineage(phrases.repartitionByRange("lang", order).sortWithinPartitions("lang", order))

    def last_chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("lang", order, "n"))):
                _step(chain, *row)
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "at": at, "lang": lang, "phrase": phrase, "n": n}
                                          for at, (lang, phrase, n) in enumerate(chain)],
                                         pa.schema([("part", pa.int32()), ("at", pa.int32()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())]))

    # A part of the stream begins in the chain that the parts before it leave: a few rows for each part.
    before, chain, at = {}, [], 0
    for row in stream.mapInArrow(last_chain, "part int, at int, lang string, phrase string, n long").orderBy("part", "at").collect():
        for part in range(at, row["part"] + 1):
            before[part] = list(chain)
        at = row["part"] + 1
        _step(chain, row["lang"], row["phrase"], row["n"])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = list(before.get(TaskContext.get().partitionId(), []))
        for batch in batches:
            counts = []
            for row in zip(*(batch[c].to_pylist() for c in ("lang", order, "n"))):
                _step(chain, *row)
                counts.append([n for _, _, n in chain])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.list_(pa.int64()))], [*batch.schema.names, parts])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.schema)
    return stream.mapInArrow(sweep, f"{fields}, {parts} array<bigint>")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than by chance.

    Texts are lower-cased (A to Z) and cut into pieces at ``. , ; : ! ?`` and
    line breaks, and these into words at spaces and tabs. A phrase of two to
    ``MAX_WORDS`` words counts if it occurs ``min_count`` times, overlaps
    included. Cut in two, it scores 1000 * a * n / (l * r), rounded down, with
    the counts a of the phrase, l and r of its parts and n of all words; its
    weakest cut counts. Phrases that occur only inside a longer one are left out.

    Returns lang, rank, phrase, a, l, r, n, score. A null ``lang`` is the
    language "und"; null and empty texts hold no words, repeated rows count each
    time, other columns are not read, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    frequent, totals = frequent_phrases(texts, min_count)
    reversed_words = F.concat(F.array_join(F.reverse(F.split(F.rtrim("phrase"), " ")), " "), F.lit(" "))
    by_prefix = _part_counts(frequent, "phrase", "lefts")
    by_suffix = _part_counts(frequent.withColumn("backward", reversed_words), "backward", "rights").select("lang", "phrase", "rights")
    both = cut_lineage(by_prefix.join(by_suffix.hint("merge"), ["lang", "phrase"]).filter("words > 1"))
    # A phrase as frequent as one with a word more occurs only inside that one.
    without_last = F.expr("concat(substring_index(phrase, ' ', words - 1), ' ')")
    without_first = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    inner = both.filter("n = lefts[words - 2]").select("lang", without_last.alias("phrase")).union(
        both.filter("n = rights[words - 2]").select("lang", without_first.alias("phrase")))
    cut = F.expr("""array_min(transform(sequence(1, words - 1), k -> struct(
        (cast(n AS decimal(19, 0)) * 1000 * total) div (cast(lefts[k - 1] AS decimal(19, 0)) * rights[words - k - 1]) AS score,
        k, lefts[k - 1] AS l, rights[words - k - 1] AS r)))""")
    scored = both.join(inner, ["lang", "phrase"], "left_anti").join(totals, "lang").select(
        "lang", F.expr("left(phrase, length(phrase) - 1)").alias("phrase"), F.col("n").alias("a"), F.col("total").alias("n"), cut.alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents table."""
    return collocations(read_table(spark, data_dir, "documents"))
