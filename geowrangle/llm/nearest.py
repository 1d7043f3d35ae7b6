"""Nearest neighbours by counting collisions in sorted projections.

Vectors are projected on random directions, and each projection is kept sorted.
A query looks at the window around its own projection in each direction; a
vector that lies in enough of the windows is a candidate, and its inner product
is computed exactly. The windows of a query widen until a vector outside of them
can hardly be nearer than the neighbours found. Rows and queries meet in blocks, so every row is searched and no task
holds more than a block of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geowrangle.llm.vectors import dimensions, matrix, usable
from geowrangle.sources.tables import read_table

#: Neighbours returned for a query.
NEAREST = 20
#: Random directions, and the share of them in which a candidate lies in the query's window.
DIRECTIONS, COLLISIONS = 64, 0.75
#: Half the first window's width, in units of the vectors' length, and how much it widens while neighbours are missing.
FIRST_WINDOW, WIDEN = 1.2, 1.3
#: Windows reach this many times as far as the last neighbour. A vector as near as that one lies in each with
#: probability 0.89, so that it fails to be a candidate once in some 1000 times.
REACH = 1.6
#: Rows, and queries, that meet in one task.
BLOCK_ROWS = 8192


def search_block(rows: np.ndarray, row_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, longest: float,
                 nearest: int = NEAREST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, row index and inner product of the ``nearest`` candidates with the largest products for each query.

    Rows come in the order of their ids, which also breaks ties; rows with the query's id are left out.

    With one more component that brings every row to the length ``longest``, the
    row with the largest inner product is the nearest one in space.
    """
    directions = np.random.default_rng(7).standard_normal((rows.shape[1] + 1, DIRECTIONS))
    scaled = rows / longest
    filled = np.sqrt(np.maximum(0.0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
    placed = (np.column_stack((scaled, filled)) @ directions).T
    order = np.argsort(placed, axis=1)
    sorted_ = np.take_along_axis(placed, order, axis=1)
    rank = np.empty_like(order, dtype=np.uint16)
    np.put_along_axis(rank, order, np.arange(len(rows), dtype=np.uint16)[None], axis=1)
    centre = ((queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ directions[:-1])
    needed, lengths = int(COLLISIONS * DIRECTIONS), np.linalg.norm(queries, axis=1)
    at, found, products = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    gap, inside = np.empty_like(rank), np.empty(rank.shape, bool)
    left, half = np.arange(len(queries)), np.full(len(queries), FIRST_WINDOW)
    while len(left):
        low = np.stack([np.searchsorted(s, m - half[left]) for s, m in zip(sorted_, centre[left].T)], axis=1)
        width = np.stack([np.searchsorted(s, m + half[left], "right") for s, m in zip(sorted_, centre[left].T)], axis=1) - low
        wider = []
        for q, start, size, whole in zip(left, low.astype(np.uint16), width.astype(np.uint16), width.min(axis=1) == len(rows)):
            # A row is in the window if its rank is; the difference wraps round for ranks below it.
            np.less(np.subtract(rank, start[:, None], out=gap), size[:, None], out=inside)
            near = np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= needed)
            near = near[row_ids[near] != query_ids[q]]
            if len(near) < nearest and not whole:
                half[q] *= WIDEN
                wider.append(q)
                continue
            product = rows[near] @ queries[q]
            if len(near) > nearest:
                last = np.partition(product, -nearest)[-nearest]
                # Equal rows can differ in the last digits of a matrix product, so the last place is decided below.
                near = near[product >= last - 1e-9 * np.abs(product).max()]
            else:
                last = product.min(initial=np.inf)
            reach = REACH * np.sqrt(max(0.0, 2 - 2 * last / (longest * lengths[q])))
            if half[q] < reach and not whole:
                half[q] = reach
                wider.append(q)
                continue
            product = (rows[near] * queries[q]).sum(axis=1)
            best = np.argsort(-product, kind="stable")[:nearest]
            near, product = near[best], product[best]
            at.append(np.full(len(near), q))
            found.append(near)
            products.append(product)
        left = np.array(wider, np.int64)
    return np.concatenate(at), np.concatenate(found), np.concatenate(products)


def nearest_neighbours(rows: DataFrame, is_query: Column, nearest: int = NEAREST, id_column: str = "vec_id", vector: str = "embedding",
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: for each query the other rows with the largest inner products.

    Ties go to the smaller id. Rows with a null id, and vectors that are null,
    zero, of an unusual length or hold null or non-finite components, take no
    part. Rows that repeat an id are candidates each, but not for that id.
    """
    width = dimensions(rows, vector)
    known = rows.filter(usable(vector, width or None) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n_rows, n_queries, longest = known.agg(F.count("*"), F.count_if("asks"), F.max(length)).first()
    row_blocks, query_blocks = max(1, -(-n_rows // block_rows)), max(1, -(-n_queries // block_rows))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    sides = (known.select("id", "vector", F.lit(False).alias("query"), block(row_blocks).alias("i"), every(query_blocks).alias("j"))
             .union(known.filter("asks").select("id", "vector", F.lit(True), every(row_blocks), block(query_blocks))))

    def search(group: pa.Table) -> pa.Table:
        query = group["query"].to_numpy()
        ids, vectors = group["id"].to_numpy(), matrix(group["vector"].combine_chunks(), width)
        order = np.argsort(ids, kind="stable")
        query, ids, vectors = query[order], ids[order], vectors[order]
        row_ids, query_ids = ids[~query], ids[query]
        at = found = np.zeros(0, np.int64)
        product = np.zeros(0)
        # Blocks hold about block_rows rows by hash; ranks of 16 bits allow 65,535.
        for start in range(0, len(row_ids) if len(query_ids) else 0, 60_000):
            part = slice(start, start + 60_000)
            a, f, p = search_block(vectors[~query][part], row_ids[part], vectors[query], query_ids, longest, nearest)
            at, found, product = np.append(at, a), np.append(found, f + start), np.append(product, p)
        return pa.table({"query_id": query_ids[at], "vec_id": row_ids[found], "score": product})

    found = sides.groupBy("i", "j").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector: query_id, rank, vec_id, score."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
