"""The map and its edits at moments of the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.operators import edits as ed
from geowrangle.operators.elements import NODE_COLUMNS
from geowrangle.operators.timeline import as_of, close_pairs, until_next
from geowrangle.plans.edits import DEDUPE_EDIT_FEED_SQL, base_nodes
from geowrangle.plans.elements import TABLES_CTES, shape_nodes
from geowrangle.plans.network import lines
from geowrangle.session import cut_lineage, scratch_path
from geowrangle.sources.publish import publish_results
from geowrangle.sources.tables import read_table

#: Edits of different editors this close together may be a conflict.
CONFLICT_SECONDS = 24 * 3600


def way_lines_at_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edited way as it looked at the moment of the edit: feed_seq, id, edited_at, points, missing, length_m.

    A node stands where the edits up to that moment had put it: the edit with the
    highest version counts, if it is newer than the base map. References to
    nodes without a position then are skipped and counted in ``missing``.
    """
    feed = read_table(spark, data_dir, "edit_feed")
    ways = ed.dedupe_edit_feed(feed.filter("kind = 'way' AND action != 'delete'").select("feed_seq", "id", "edited_at", "refs"))
    refs = ways.select("feed_seq", "edited_at", F.posexplode_outer("refs").alias("position", "node_id"))
    moves = feed.filter("kind = 'node'").select(F.col("id").alias("node_id"), "edited_at", F.struct(ed.edit_rank().alias("rank"), "action", "lat", "lon").alias("edit"))
    known = as_of(refs.filter("node_id is not null"), moves, "node_id", "edited_at", "edit")
    base = shape_nodes(spark, data_dir).select(F.col("id").alias("node_id"), "version", F.struct("lat", "lon").alias("base"))
    wins = F.col("edit").isNotNull() & (F.col("base").isNull() | (F.col("edit.rank.version") > F.coalesce("version", F.lit(0))))
    place = F.when(wins, F.when(F.col("edit.action") != "delete", F.struct("edit.lat", "edit.lon"))).otherwise(F.col("base"))
    placed = known.join(base, "node_id", "left").select("feed_seq", "position", place.alias("p")).select("feed_seq", "position", "p.lat", "p.lon")
    without = refs.filter("node_id is null").select("feed_seq", "position", F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"))
    return ways.select("feed_seq", "id", "edited_at").join(lines(placed.union(without), "feed_seq"), "feed_seq").select(
        "feed_seq", "id", "edited_at", "points", "missing", "length_m")


def node_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every state that each node was ever in: id, valid_from, valid_to and the columns of the edited nodes table.

    The row of the base map holds from the start (``valid_from`` is null) until an
    edit wins over it. An edit begins a state if it outranks all edits made up
    to then, whenever it arrived; a deletion only ends one. ``valid_to`` is null for states
    that still hold: they are the rows of ``apply_edit_feed``. The table ``history`` is
    published under ``out_dir``; a rerun takes the place of the last one.
    """
    base = cut_lineage(base_nodes(spark, data_dir))
    known = base.select("id", F.coalesce("version", F.lit(0)).alias("_known"))
    feed = ed.dedupe_edit_feed(read_table(spark, data_dir, "edit_feed").filter("kind = 'node'").drop("kind", "received_at", "refs"))
    newer = cut_lineage(feed.join(known, "id", "left").filter("_known IS NULL OR version > _known").drop("_known").withColumn("rank", ed.edit_rank()))
    winning = as_of(newer, newer.withColumnRenamed("rank", "best"), "id", "edited_at", "best").filter("rank = best")
    states = cut_lineage(until_next(winning, "id", "edited_at", "valid_to"))
    ended = states.groupBy("id").agg(F.min("edited_at").alias("valid_to"))
    columns = ["id", "valid_from", "valid_to", *NODE_COLUMNS[1:], "tags"]
    first = base.join(ended, "id", "left").withColumn("valid_from", F.lit(None).cast("timestamp")).select(*columns)
    edited = (states.filter("action != 'delete'").withColumn("valid_from", F.col("edited_at"))
              .withColumn("timestamp", ed.utc_text(F.col("edited_at"))).select(*columns))
    return publish_results(spark, {"history": first.union(edited)}, out_dir or scratch_path(spark, "node-history"))["history"]


def nodes_at(history: DataFrame, moment: Column) -> DataFrame:
    """The nodes of a history as they were at a moment."""
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.filter(held).drop("valid_from", "valid_to")


def edit_conflicts(spark: SparkSession, data_dir: str, seconds: int = CONFLICT_SECONDS) -> DataFrame:
    """Pairs of edits that different editors made to one element within a day of each other, to spot conflicts and edit wars.

    Returns kind, id, first_seq, second_seq, first_uid, second_uid and gap_s.
    Anonymous edits count as those of one editor.
    """
    feed = ed.dedupe_edit_feed(read_table(spark, data_dir, "edit_feed").select("feed_seq", "kind", "id", "uid", "edited_at"))
    pairs = close_pairs(feed, ["kind", "id"], "edited_at", "feed_seq", seconds, ~F.col("a.uid").eqNullSafe(F.col("b.uid")))
    gap = (F.unix_micros("b.edited_at") - F.unix_micros("a.edited_at")) / 1e6
    return pairs.select("kind", "id", F.col("a.feed_seq").alias("first_seq"), F.col("b.feed_seq").alias("second_seq"),
                        F.col("a.uid").alias("first_uid"), F.col("b.uid").alias("second_uid"), gap.alias("gap_s"))


# --- the same results as DuckDB SQL ---

EDIT_CONFLICTS_SQL = f"""WITH feed AS ({DEDUPE_EDIT_FEED_SQL})
SELECT a.kind, a.id, a.feed_seq AS first_seq, b.feed_seq AS second_seq, a.uid AS first_uid, b.uid AS second_uid,
  (epoch_us(b.edited_at) - epoch_us(a.edited_at)) / 1e6 AS gap_s
FROM feed a JOIN feed b ON a.kind = b.kind AND a.id = b.id AND (a.edited_at, a.feed_seq) < (b.edited_at, b.feed_seq)
  AND epoch_us(b.edited_at) - epoch_us(a.edited_at) <= {CONFLICT_SECONDS * 1_000_000} AND a.uid IS DISTINCT FROM b.uid"""

NODE_HISTORY_SQL = f"""WITH {TABLES_CTES}, base AS (SELECT s.*, c.tags FROM shaped_nodes s JOIN current_nodes c USING (id)),
newer AS (SELECT f.* FROM ({DEDUPE_EDIT_FEED_SQL}) f LEFT JOIN base b ON f.id = b.id
  WHERE f.kind = 'node' AND (b.id IS NULL OR f.version > coalesce(b.version, 0))),
winning AS (SELECT * FROM newer f WHERE NOT EXISTS (SELECT 1 FROM newer g WHERE g.id = f.id AND g.edited_at <= f.edited_at
  AND (g.version > f.version OR (g.version = f.version AND (g.edited_at, g.feed_seq) > (f.edited_at, f.feed_seq))))),
states AS (SELECT *, lead(edited_at) OVER (PARTITION BY id ORDER BY edited_at) AS valid_to FROM winning)
SELECT id, NULL::TIMESTAMP AS valid_from, (SELECT min(edited_at) FROM winning w WHERE w.id = b.id) AS valid_to,
  lat, lon, "user", uid, version, changeset, timestamp, tags FROM base b
UNION ALL SELECT id, edited_at, valid_to, lat, lon, "user", uid, version, changeset, strftime(edited_at, '%Y-%m-%dT%H:%M:%SZ'), tags
FROM states WHERE action <> 'delete'"""
