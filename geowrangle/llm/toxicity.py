"""Toxicity scores from logistic regression on hashed word n-grams and skip-grams.

Weights are learned one document at a time with the follow-the-regularised-leader
method: every feature has its own learning rate, and features that do not earn
their L1 penalty keep the weight 0. What is left is a short list of weights that
every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.llm.texts import distinct, run_sums, slices, split_words, starts
from geowrangle.sources.tables import read_table

#: Features are hashed to so many bits.
FEATURE_BITS = 22
#: At most so many labelled documents are learned from, chosen by a hash of the id.
SAMPLE_DOCS = 20_000
#: Their features number so many at most; documents that do not fit any more are left out.
SAMPLE_FEATURES = 50_000_000
#: All are gone through so often at least, and until so many have been seen.
EPOCHS, STEPS = 3, 25_000
#: Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 32.0, 0.0
#: A toxic document weighs at most so many others in learning.
MOST_WORTH = 20.0
#: From this score on a text is predicted to be toxic.
THRESHOLD = 0.7

_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’…–—"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in a row and the text of each: words, pairs of neighbours and pairs that skip one word.

    Words are in lower case and without marks around them.
    """
    words, at = split_words(texts)
    each, codes = distinct(words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w.lower().strip(_MARKS)) for w in each.to_pylist()), np.uint64, len(each))[codes]
    of = np.repeat(np.arange(len(at) - 1), np.diff(at))
    found, owners = [hashes], [of]
    for gap in (1, 2):
        same = of[gap:] == of[:-gap]
        found.append((hashes[:-gap] * _STEP * np.uint64(gap) ^ hashes[gap:])[same] * _STEP)
        owners.append(of[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def fit(rows: Iterator[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Indices and weights that are not 0, learned from labels (0 or 1) and arrays of distinct features; index 2^bits is the bias."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0, -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    rows = [(label, np.append(found, 1 << FEATURE_BITS).astype(np.int32)) for label, found in rows]
    share = np.mean([label for label, _ in rows]) if rows else 0.5
    worth = (1.0, np.clip((1 - share) / max(share, 1e-9), 1, MOST_WORTH))  # of a document, so that the classes weigh the same
    for _ in range(max(EPOCHS, -(-STEPS // max(1, len(rows))))):
        for label, at in rows:
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label) * worth[label]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    used = np.flatnonzero(np.abs(z) > L1)
    return used, weights(used)


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", n_docs: int = SAMPLE_DOCS,
          n_features: int = SAMPLE_FEATURES) -> DataFrame:
    """``feature`` and ``weight`` learned from at most ``n_docs`` labelled documents with ``n_features`` features in all.

    Null labels and null ids are left out. Equal rows of one id count once.
    """
    drawn = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(n_docs))  # so it is small enough to broadcast
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(F.xxhash64("doc_id", "text").alias("draw"), "label", "text")
    # An id may stand in very many rows, so the bound holds for what the join found. Only hashes are sorted.
    last = sample.select("draw").distinct().orderBy("draw").limit(n_docs).agg(F.max("draw")).first()[0]
    sample = sample.filter(F.col("draw") <= F.lit(last).cast("long")).dropDuplicates(["draw", "label"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, owner = features(batch["text"])
            both = np.unique(owner << FEATURE_BITS | found)
            at = np.searchsorted(both >> FEATURE_BITS, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at), pa.array((both & ((1 << FEATURE_BITS) - 1)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["draw"], batch["label"], lists], ["draw", "label", "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((label, found) for batch in batches for label, found in zip(batch["label"].to_pylist(), _arrays(batch["features"])))
        used, weights = fit(_first(rows, n_features))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights)], ["feature", "weight"])

    found = sample.mapInArrow(extract, "draw long, label int, features array<int>")
    return found.repartition(1).sortWithinPartitions("draw").mapInArrow(train, "feature long, weight double")


def _first(rows: Iterator[tuple[int, np.ndarray]], n_features: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows from the first on that have at most ``n_features`` features in all; a row too long for what is left is skipped."""
    for label, found in rows:
        if len(found) <= n_features:
            n_features -= len(found)
            yield label, found.copy()  # so that the batch it lies in can go


def _arrays(lists: pa.ListArray) -> list[np.ndarray]:
    at = starts(lists.value_lengths().to_numpy(zero_copy_only=False))
    values = lists.flatten().to_numpy()
    return [values[a:b] for a, b in zip(at[:-1], at[1:])]


def score(docs: DataFrame, weights: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from the threshold on) for every text.

    A feature counts once in a text. Null texts and texts without words get the
    score of the bias alone. Repeated rows and null ids are kept.
    """
    learned = np.array([tuple(r) for r in weights.sort("feature").collect()], dtype=[("feature", np.int64), ("weight", np.float64)])
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << FEATURE_BITS) + 1)
        table[shared.value["feature"]] = shared.value["weight"]
        for batch in slices(batches, "text"):
            found, owner = features(batch["text"])
            told = table[found] != 0
            both = np.unique(owner[told] << FEATURE_BITS | found[told])
            at = np.searchsorted(both >> FEATURE_BITS, np.arange(batch.num_rows + 1))
            total = run_sums(table[both & ((1 << FEATURE_BITS) - 1)], at) + table[-1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id, whose labels are not learned."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is: doc_id, held_out, score, predicted."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score(docs, learn(docs, labels.filter(~held_out(labels["doc_id"]))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
