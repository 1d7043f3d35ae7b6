"""The edit feed: deduplication, winning edits and merging into the nodes.

The feed is at-least-once and out of order: redeliveries are exact copies with
the same ``feed_seq`` and late rows arrive days after newer ones. Every step
here is order-independent, so batch and streaming runs agree.

Winning edits are chosen with a ``max`` over an ordering struct grouped by
element. The aggregate runs partially on each task before the shuffle, so an
element edited millions of times still moves one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDIT_PAYLOAD = ["action", "lat", "lon", "uid", "user", "changeset", "tags", "refs"]


def dedupe_edit_feed(feed: DataFrame) -> DataFrame:
    """One row per ``feed_seq``; late and out-of-order rows are kept."""
    return feed.dropDuplicates(["feed_seq"])


def edit_rank(prefix: str = "") -> Column:
    """The order in which edits of one element supersede each other."""
    return F.struct(
        F.col(f"{prefix}version").alias("version"),
        F.col(f"{prefix}edited_at").alias("edited_at"),
        F.col(f"{prefix}feed_seq").alias("feed_seq"),
    )


def winning_edits(feed: DataFrame, payload: list[str] | None = None, keys: tuple[str, ...] = ("kind", "id")) -> DataFrame:
    """Per (kind, id): the edit with the highest (version, edited_at, feed_seq).

    Copies of one ``feed_seq`` are identical, so they need no prior
    deduplication here. Returns kind, id, version, edited_at, feed_seq and the
    payload columns of the winning edit. Edits of a single kind need only ``id``
    as key; a join on the id then takes them without another shuffle.
    """
    payload = EDIT_PAYLOAD if payload is None else payload
    best = F.max(F.struct(edit_rank().alias("rank"), *[F.col(c) for c in payload])).alias("w")
    return feed.groupBy(*keys).agg(best).select(
        *keys, "w.rank.version", "w.rank.edited_at", "w.rank.feed_seq", *[f"w.{c}" for c in payload]
    )


def utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whatever the session zone."""
    # Added to an epoch without a zone, so that no local clock change is passed.
    none = F.lit(0)
    local = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(none, none, none, F.unix_seconds(ts))
    return F.concat(F.replace(local.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def tag_differences(base: DataFrame, edited: DataFrame) -> DataFrame:
    """Per (id, k) whose multiset of values differs between two tag lists.

    ``base`` and ``edited`` are (id, tags). Tags with null k or v are ignored.
    Returns id, k, old (smallest old value), new (smallest new value). Values
    are compared through per-value counts, never by listing pairs.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        t = df.select("id", F.explode("tags").alias("t")).select("id", F.col("t.k").alias("k"), F.col("t.v").alias("v"))
        return t.filter(F.col("k").isNotNull() & F.col("v").isNotNull()).withColumn("side", F.lit(name))

    rows = side(base, "old").unionByName(side(edited, "new"))
    per_value = rows.groupBy("id", "k", "v").agg(
        F.count_if(F.col("side") == "old").alias("n_old"), F.count_if(F.col("side") == "new").alias("n_new")
    )
    per_key = per_value.groupBy("id", "k").agg(
        F.max((F.col("n_old") != F.col("n_new")).cast("int")).alias("differs"),
        F.min(F.when(F.col("n_old") > 0, F.col("v"))).alias("old"),
        F.min(F.when(F.col("n_new") > 0, F.col("v"))).alias("new"),
    )
    return per_key.filter(F.col("differs") == 1).select("id", "k", "old", "new")
