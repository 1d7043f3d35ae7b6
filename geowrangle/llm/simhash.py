"""SimHash near-duplicates, found through Golay-code keys.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ
in three bits or fewer, some two segments differ in at most one bit each. The
binary Golay code puts every 23-bit word next to one codeword: the codewords
next to a segment and next to its one-bit neighbours give it a few keys, and
two segments one bit apart share one. Fingerprints that share keys in two
segments are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.llm.texts import slices
from geowrangle.operators.components import components
from geowrangle.session import cut_lineage
from geowrangle.sources.tables import read_table

#: Words in a shingle, and the seed of its hash.
SHINGLE_WORDS, SEED = 3, 42
#: Fingerprints with at most so many different bits are near-duplicates; the keys find no more than that.
MAX_BITS = 3
#: Bits of the three segments.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS, seed: int = SEED) -> list[int]:
    """Hashes of all runs of ``words`` words, or of the whole text if it has fewer."""
    parts = text.lower().split()
    if len(parts) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(parts), seed)] if parts else []
    digest = xxhash.xxh64_intdigest
    return [digest(s, seed) for s in map(b" ".join, zip(*(parts[i:] for i in range(words))))]


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that more than half of the hashes have; 0 if there are none."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(bits), 255):  # sums of so many bits fit a byte
        set_in += bits[at : at + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """The id column and ``bits``, the fingerprint as a signed long.

    Only A-Z are put in lower case, and words stand between ASCII white space.
    Null texts and texts without words have fingerprint 0.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bits = [fingerprint(np.array(shingle_hashes(t or b"", words), np.uint64)) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.array(bits, np.uint64).view(np.int64))], ["id", "bits"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(make, f"id {rows.schema['id'].dataType.simpleString()}, bits long").withColumnRenamed("id", id_column)


@lru_cache(maxsize=1)
def _corrections() -> np.ndarray:
    """By syndrome, the error of up to three bits that leads to the codeword."""
    errors = np.array([sum(1 << b for b in flips) for n in range(4) for flips in combinations(range(23), n)])
    found = np.zeros(2048, np.int64)
    found[_syndrome(errors)] = errors
    return found


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of the words, as polynomials over two elements, by the generator."""
    for bit in range(22, 10, -1):
        words = words ^ ((words >> bit & 1) * (GENERATOR << (bit - 11)))
    return words


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The number, below 4096, of the codeword within three bits of each 23-bit word."""
    return (words ^ _corrections()[_syndrome(words)]) >> 11


def segment_keys(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword numbers of words and of their one-bit neighbours: an array by word, and which of its entries are new in their row."""
    keys = np.sort(codeword_index(words[:, None] ^ np.concatenate(([0], 1 << np.arange(width)))), axis=1)
    return keys, np.concatenate((np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]), axis=1)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (side, key, bits): of two segments, side 0 varies the first one's keys and side 1 the second one's."""
    for batch in batches:
        bits = batch["bits"].to_numpy()
        shift, segments = 0, []
        for width in SEGMENTS:
            segments.append((bits.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1))
            shift += width
        own = [codeword_index(s) for s in segments]
        near = [segment_keys(s, width) for s, width in zip(segments, SEGMENTS)]
        for pair, (i, j) in enumerate(combinations(range(3), 2)):
            for side, (varied, fixed) in enumerate(((i, j), (j, i))):
                keys, new = near[varied]
                row, column = np.nonzero(new)
                first, second = (keys[row, column], own[fixed][row]) if side == 0 else (own[fixed][row], keys[row, column])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), side, np.int8)), pa.array((pair << 24) + (first << 12) + second),
                                                  pa.array(bits[row])], ["side", "key", "bits"])


def links(distinct_bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``a`` < ``b`` of the distinct fingerprints in ``bits`` that differ in at most ``max_bits`` (3 or fewer) bits."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find pairs with up to {MAX_BITS} different bits")
    keyed = distinct_bits.select("bits").mapInArrow(_keys, "side byte, key long, bits long")
    one, two = (keyed.filter(F.col("side") == side).select("key", F.col("bits").alias(name)) for side, name in enumerate("ab"))
    return one.join(two, "key").filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b").distinct()


def _first_of_groups(marked: DataFrame, first: str, max_bits: int) -> DataFrame:
    """For every fingerprint in ``bits``, the smallest value of the column ``first`` that links lead to.

    Equal fingerprints are one node of the graph, so exact copies cost no pairs.
    """
    nodes = marked.groupBy("bits").agg(F.min(first).alias("least"))
    groups = components(links(nodes, max_bits)).withColumnRenamed("node", "bits")
    joined = nodes.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    return joined.select("bits", "component").join(joined.groupBy("component").agg(F.min("least").alias("first")), "component").select("bits", "first")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked: ``doc_id``, ``bits`` and ``component_id``.

    ``component_id`` is the smallest doc_id that links lead to. Texts without
    words have fingerprint 0 and are linked like others; a null doc_id stays
    null and counts only if its whole group has no other; repeated rows are
    kept.
    """
    marked = cut_lineage(fingerprints(docs, words=words))
    groups = _first_of_groups(marked, "doc_id", max_bits).withColumnRenamed("first", "component_id")
    return marked.join(groups, "bits").select("doc_id", "bits", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and group of every document: doc_id, fingerprint (16 hex digits), component_id."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id (null last) of each near-duplicate group, with all its columns.

    Rows that share a doc_id but not their text are documents of their own; of
    rows equal in both, one is kept.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    marked = cut_lineage(fingerprints(docs.select(key.alias("key"), "text"), "key", words=words))
    kept = _first_of_groups(marked, "key", max_bits).select("first.doc_id", "first.text_hash").distinct()
    packed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.text_hash") == F.col("k.text_hash"))
    return packed.join(kept.alias("k"), same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
