"""Builds the prefix tree of conversations, to store and train on shared beginnings once.

A conversation is a sequence of turn ids; equal sequences are stored once with
their number. All sequences begin in one container under the root of the tree.
A container with too many of them bursts: its head becomes a node, and its
sequences move on by their next turn, each group with what remains of it to a
container of its own. Small containers are sorted, each in one task, and a sweep
over neighbours turns them into nodes. Totals then flow up through the heads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geowrangle.session import cut_lineage

#: Different sequences that one task sorts together.
CONTAINER = 20_000

_NODE = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
         ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.binary()), ("above", pa.binary())]
_NODE_SCHEMA = ", ".join(f"{name} {'binary' if kind == pa.binary() else 'long'}" for name, kind in _NODE)


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Turn ids and numbers of words of every conversation: conv_id, seq, words. Texts are left behind before rows meet."""
    text = F.coalesce("text", F.lit(""))
    turn_id = F.unhex(F.md5(F.concat(F.coalesce("role", F.lit("")), F.lit("\0"), text).cast("binary")))
    ids = turns.select("conv_id", F.struct("turn", turn_id.alias("id"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("t"))
    listed = ids.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return conversations.join(listed, "conv_id", "left").select(
        "conv_id", F.coalesce("t.id", F.expr("cast(array() AS array<binary>)")).alias("seq"), F.coalesce("t.words", F.expr("cast(array() AS array<int>)")).alias("words"))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose sequences come in order."""
    def close(stack: list[dict], depth: int, done: list[dict]) -> None:
        """Finish the nodes below ``depth``, deepest first, and add them up in their parents."""
        while len(stack) > depth:
            node = stack.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("words")
            for child in node.pop("children"):
                child["parent_conv_id"] = node["conv_id"]
            done.append(node)
            if stack:
                up = stack[-1]
                up["conv_id"] = min(up["conv_id"], node["conv_id"])
                up["children"].append(node)
                up["n_children"] += 1
                for total in ("n_convs", "n_leaves", "saved_tokens"):
                    up[total] += node[total]

    def node(depth: int, words: int, row: dict, above: bytes | None) -> dict:
        return {"conv_id": row["conv_id"], "depth": depth, "parent_conv_id": row["parent_conv_id"], "n_convs": 0, "n_children": 0, "n_leaves": 0,
                "saved_tokens": 0, "ends": None, "above": above, "words": words, "children": []}

    stack, seen, head, done = [], [], None, []
    for batch in batches:
        for row in batch.to_pylist():
            seq, shared = row["seq"], 0
            if row["head"] != head:
                close(stack, 0, done)
                head, seen = row["head"], []
                stack.append(node(row["depth"], row["head_words"], row, row["above"]))
            while shared < min(len(seq), len(seen)) and seq[shared] == seen[shared]:
                shared += 1
            close(stack, shared + 1, done)
            for at in range(shared, len(seq)):
                stack.append(node(row["depth"] + at + 1, row["words"][at], row, None))
            last, seen = stack[-1], seq
            last["n_convs"] += row["n"]
            last["conv_id"], last["ends"] = min(last["conv_id"], row["conv_id"]), row["full"]
        # Children still wait for the smallest member of an open parent.
        waiting = {id(child) for open_node in stack for child in open_node["children"]}
        yield pa.RecordBatch.from_pylist([x for x in done if id(x) not in waiting], pa.schema(_NODE))
        done = [x for x in done if id(x) in waiting]
    close(stack, 0, done)
    yield pa.RecordBatch.from_pylist(done, pa.schema(_NODE))


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conversation ids of each sequence; ids come in order and are not held."""
    full, digest = None, None
    for batch in batches:
        found = []
        for now, conv_id in zip(batch["full"].to_pylist(), batch["conv_id"].to_pylist()):
            if now == full:
                digest.update(b",%d" % conv_id)
                continue
            if full is not None:
                found.append((full, digest.hexdigest()))
            full, digest = now, hashlib.sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())], ["ends", "ends_sha256"])
    if full is not None:
        yield pa.RecordBatch.from_arrays([pa.array([full], pa.binary()), pa.array([digest.hexdigest()])], ["ends", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; a conversation is its turns by
    ``turn`` (null first, equal ones in a fixed order of their contents), and two
    turns are equal if role and text are; null counts as empty. ``conversations``
    may name all conversations by ``conv_id``, also those without turns. Rows
    without a ``conv_id`` belong to none and are left out; a repeated row is a
    turn of its own; other columns are not read; without conversations there are no nodes.

    Returns conv_id (the smallest that begins so), depth (its number of turns),
    parent_conv_id, n_convs, n_children, n_leaves (ends of the tree below),
    saved_tokens (words that need not be repeated in the tree below) and
    ends_sha256 (of the ids that end here, in order, joined by commas).
    The turn ids of one conversation, 16 bytes each, must fit in a task.
    """
    turns = turns.filter("conv_id is not null").select("conv_id", "turn", "role", "text")
    named = (turns if conversations is None else conversations.filter("conv_id is not null")).select("conv_id").distinct()
    full = F.unhex(F.md5(F.concat(F.lit(b"."), F.array_join(F.transform("seq", F.hex), "").cast("binary"))))
    each = cut_lineage(_sequences(turns, named).withColumn("full", full))
    rows = each.groupBy("seq", "words", "full").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).select(
        F.lit(b"").alias("head"), F.lit(None).cast("binary").alias("above"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(0).alias("depth"), F.lit(0).alias("head_words"), "*")

    small, heads = [], []
    while True:
        rows = cut_lineage(rows)
        # Each of these heads has more than a container's rows, so they are few.
        big = cut_lineage(rows.groupBy("head").agg(
            F.count("*").alias("rows"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_conv_id").alias("parent_conv_id"),
            F.sum("n").alias("n_convs"), F.first("head_words").alias("head_words"), F.first("above").alias("above"),
            F.max(F.when(F.size("seq") == 0, F.col("full"))).alias("ends")).filter(F.col("rows") > container).drop("rows"))
        if big.isEmpty():
            small.append(rows)
            break
        heads.append(big)
        names = F.broadcast(big.select("head", F.col("conv_id").alias("up")))
        small.append(rows.join(names, "head", "left_anti"))
        rows = rows.join(names, "head").filter(F.size("seq") > 0).select(
            F.unhex(F.md5(F.concat("head", F.col("seq")[0]))).alias("head"), F.col("head").alias("above"), F.col("up").alias("parent_conv_id"),
            (F.col("depth") + 1).alias("depth"), F.col("words")[0].alias("head_words"), F.expr("slice(seq, 2, size(seq))").alias("seq"),
            F.expr("slice(words, 2, size(words))").alias("words"), "full", "n", "conv_id")

    contained = small[0]
    for more in small[1:]:
        contained = contained.unionByName(more)
    nodes = cut_lineage(contained.repartition("head").sortWithinPartitions("head", "seq").mapInArrow(_sweep, _NODE_SCHEMA))
    for big in reversed(heads):
        below = nodes.filter("above is not null").groupBy(F.col("above").alias("head")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
        nodes = cut_lineage(nodes.unionByName(big.join(below, "head").select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved") + (F.col("n_convs") - 1) * F.col("head_words")).alias("saved_tokens"), "ends", "above")))

    ends = each.select("full", "conv_id").repartition("full").sortWithinPartitions("full", "conv_id").mapInArrow(_end_digests, "ends binary, ends_sha256 string")
    return nodes.join(ends, "ends", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
