"""Near-duplicate embeddings through learned binary codes.

Iterative quantisation learns rotations that turn vectors into balanced binary
codes with little loss. The codes are cut into short substrings, one table for
each; vectors that agree in a substring and have the same label meet in a bucket
and are compared by their original vectors. The closer all vectors lie to each
other, the shorter the substrings have to be for links to be found; where short
ones would save nothing, all vectors of a label are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.llm.vectors import dimensions, matrix, usable
from geowrangle.operators.components import components
from geowrangle.session import cut_lineage
from geowrangle.sources.tables import read_table

#: Vectors of the same label are linked from this cosine on.
MIN_COSINE = 0.93
#: Tables, and the most bits that each table's keys have.
TABLES, KEY_BITS = 40, 12
#: Rotations are learned from at most so many vectors, in so many rounds.
SAMPLE_ROWS, ROUNDS = 10_000, 30
#: Buckets above this size are split, and their parts compared two by two.
PART_ROWS = 1000


def learn_rotations(sample: np.ndarray, n_bits: int, rounds: int = ROUNDS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The mean of unit vectors, and directions whose signs are the bits of their codes.

    Each rotation starts at random and alternates between the codes nearest to
    the rotated vectors and the rotation that brings the vectors nearest to them.
    """
    rng, width = np.random.default_rng(seed), sample.shape[1]
    mean = sample.mean(axis=0)
    axes = np.linalg.svd((sample - mean).T @ (sample - mean))[0]
    turned, found = (sample - mean) @ axes, []
    for _ in range(-(-n_bits // width)):
        rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(turned.T @ np.where(turned @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        found.append(axes @ rotation)
    return mean, np.concatenate(found, axis=1)[:, :n_bits]


def learn_tables(sample: np.ndarray, min_cosine: float, seed: int = 6) -> tuple[np.ndarray, np.ndarray, int]:
    """The mean of unit vectors, the directions of all bits, and the number of tables.

    Keys are as long as they can be while pairs at ``min_cosine`` still meet in
    a table: each sampled vector is tried with one made by turning it towards
    another. Where keys would have to be so short that the tables compare more
    pairs than there are, a single table has one key for all.
    """
    mean, directions = learn_rotations(sample, TABLES * KEY_BITS)
    one = np.resize(sample, (SAMPLE_ROWS, sample.shape[1]))
    turn = np.roll(one, 1, axis=0) + 0.01 * np.random.default_rng(seed).standard_normal(one.shape)
    turn -= np.einsum("ij,ij->i", turn, one)[:, None] * one
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
    two = min_cosine * one + np.sqrt(max(0.0, 1 - min_cosine**2)) * turn
    same = ((one - mean) @ directions > 0) == ((two - mean) @ directions > 0)
    for bits in range(KEY_BITS, 0, -1):
        if 1 << bits <= TABLES:
            break
        if same[:, : TABLES * bits].reshape(len(one), TABLES, bits).all(axis=2).any(axis=1).all():
            return mean, directions[:, : TABLES * bits], TABLES
    return mean, directions[:, :0], 1


def table_keys(vectors: np.ndarray, mean: np.ndarray, directions: np.ndarray, tables: int) -> np.ndarray:
    """The keys of unit vectors in each table."""
    n_bits = directions.shape[1] // tables
    bits = (vectors - mean) @ directions > 0
    return bits.reshape(len(vectors), tables, n_bits) @ (1 << np.arange(n_bits))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _first_met(one: np.ndarray, two: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether pairs, given by their keys in all tables, meet in no table before the given one."""
    return (one == two).argmax(axis=1) == table


def _compare(rows: dict[str, np.ndarray], vectors: np.ndarray, model: tuple, min_cosine: float) -> Iterator[tuple]:
    """Links within whole groups of consecutive rows: arrays of vec_id, another vector of its component, and links first met here."""
    new = np.flatnonzero(np.concatenate(([True], rows["group"][1:] != rows["group"][:-1])))
    size = np.diff(np.append(new, len(vectors)))
    own = np.repeat(np.arange(len(size)), size)
    ids, copies, part, split = rows["id"], rows["copies"], rows["part"], rows["split"]
    small = size[own] <= 16
    for step in range(1, 16):
        one = np.flatnonzero(small[:-step] & (own[:-step] == own[step:])) if len(own) > step else np.zeros(0, np.int64)
        if not len(one):
            break
        two = one + step
        linked = (np.einsum("ij,ij->i", vectors[one], vectors[two]) >= min_cosine) & (~split[one] | (part[one] != part[two]))
        one, two = one[linked], two[linked]
        first = _first_met(table_keys(vectors[one], *model), table_keys(vectors[two], *model), rows["table"][one])
        one, two = one[first], two[first]
        yield np.append(ids[one], ids[two]), np.append(ids[two], ids[one]), np.append(copies[two], copies[one])
    for at, n in zip(new[size > 16], size[size > 16]):
        here = slice(at, at + n)
        linked = vectors[here] @ vectors[here].T >= min_cosine
        if split[at]:
            linked &= part[here][:, None] != part[here]
        np.fill_diagonal(linked, False)
        keys = table_keys(vectors[here], *model)
        counted = linked.copy()
        for earlier in range(rows["table"][at]):
            counted &= keys[:, earlier][:, None] != keys[:, earlier]
        least, before = np.arange(n), None
        while before is None or (least != before).any():
            before, least = least, np.minimum(least, np.where(linked, least, n).min(axis=1))
        yield ids[here], ids[here][least], counted @ copies[here]


def find_links(vectors: DataFrame, width: int, min_cosine: float = MIN_COSINE, part_rows: int = PART_ROWS) -> DataFrame:
    """``id``, ``other`` and ``n``: ``id`` has ``n`` links that no other row counts, and is connected with ``other``.

    ``vectors`` has distinct vectors: ``id``, ``label``, ``vector`` and
    ``copies``, the weight of a link to it.
    """
    drawn = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks()
    model = learn_tables(_unit(matrix(drawn, width)), min_cosine) if len(drawn) else (np.zeros(width), np.zeros((width, 0)), 1)

    def to_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = table_keys(_unit(matrix(batch["vector"], width)), *model)
            for table in range(keys.shape[1]):
                yield pa.RecordBatch.from_arrays([pa.array((table << KEY_BITS) + keys[:, table]), *batch.columns], ["key", *batch.schema.names])

    keyed = vectors.select("label", "id", "copies", "vector").mapInArrow(
        to_tables, f"key long, label long, id long, copies long, vector {vectors.schema['vector'].dataType.simpleString()}")
    large = (keyed.groupBy("label", "key").count().filter(F.col("count") > part_rows)
             .select("label", "key", F.ceil(F.col("count") / part_rows).cast("int").alias("parts")))
    parted = keyed.join(large, ["label", "key"], "left").withColumn("part", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int"))
    # A part of a split bucket meets itself and every other part.
    met = parted.withColumn("with", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    by = ["label", "key", "one", "two"]
    groups = (met.select("label", "key", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("two"), "id", "copies", "part", "vector")
              .repartition(*by).sortWithinPartitions(*by))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in _with_end(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                kept = table if kept is None else pa.concat_tables([kept, table])
            if kept is None:
                break
            names = np.stack([kept[c].to_numpy().astype(np.int64) for c in by])
            change = np.concatenate(([True], (names[:, 1:] != names[:, :-1]).any(axis=0)))
            whole = len(change) if batch is None else int(np.flatnonzero(change)[-1])  # the last group may go on
            if whole:
                now = kept.slice(0, whole).combine_chunks()
                rows = {c: now[c].to_numpy() for c in ("id", "copies", "part")}
                rows |= {"group": np.cumsum(change[:whole]), "split": names[2, :whole] != names[3, :whole], "table": names[1, :whole] >> KEY_BITS}
                for columns in _compare(rows, _unit(matrix(now["vector"].combine_chunks(), width)), model, min_cosine):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "other", "n"])
            kept = kept.slice(whole)

    return groups.mapInArrow(compare, "id long, other long, n long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(rows: DataFrame, min_cosine: float = MIN_COSINE, part_rows: int = PART_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row with ``vec_id``, ``embedding`` and ``label``.

    ``n_links`` counts the other rows with the same label and a cosine of at least
    ``min_cosine``, ``component_id`` is the smallest vec_id that links lead to,
    and ``kept`` marks the row that has it. Rows with a null id or label, and
    vectors that are null, zero, of an unusual length or hold null or non-finite
    components, have no links. Equal vectors are compared once; a repeated row
    counts as one more vector. Labels may be of any type that can be hashed.
    """
    width = dimensions(rows, "embedding")
    kind = "array<float>" if rows.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    takes_part = usable("embedding", width or None) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    marked = rows.select("vec_id", "label", "embedding", takes_part.alias("ok")).withColumn("same", F.when(F.col("ok"), F.xxhash64("label", "embedding")))
    distinct = cut_lineage(marked.filter("ok").groupBy("same", F.xxhash64("label").alias("label"), F.col("embedding").cast(kind).alias("vector"))
                           .agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies")))
    found = cut_lineage(find_links(distinct, width, min_cosine, part_rows))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    of_vector = distinct.select("same", "id", "copies").join(counts, "id", "left").join(groups, "id", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = marked.drop("embedding", "label").join(of_vector, "same", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings of the same label: vec_id, n_links, component_id, kept."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
