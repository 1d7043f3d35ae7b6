"""Edit-feed jobs: deduplication, winning edits, merging and tag differences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.operators import edits as ed
from geowrangle.operators import elements as el
from geowrangle.operators import quality as q
from geowrangle.plans import elements as _e
from geowrangle.plans.tables import element_tables, flat_tables
from geowrangle.schemas import TABLE_ORDER
from geowrangle.session import scratch_path
from geowrangle.sources import element_table as et
from geowrangle.sources import publish as pub
from geowrangle.sources.tables import read_name_fixes, read_table


def base_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shaped current nodes with their raw tags: the rows edits are applied to."""
    return el.shape_nodes(el.current_nodes(read_table(spark, data_dir, "map_nodes")), "tags")


def dedupe_edit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with redelivered copies removed."""
    return ed.dedupe_edit_feed(read_table(spark, data_dir, "edit_feed"))


def latest_edit_per_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning edit of every edited element, independent of arrival order."""
    feed = read_table(spark, data_dir, "edit_feed")
    return ed.winning_edits(feed, ["action"]).select("kind", "id", "feed_seq", "action", "version", "edited_at")


def node_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "edit_feed").filter(F.col("kind") == "node")
    return ed.winning_edits(feed, et.PAYLOAD["node"])


def base_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ways with their raw tags and references: the rows edits are applied to."""
    return el.current_ways(read_table(spark, data_dir, "map_ways"))


def apply_edits(spark: SparkSession, data_dir: str, table_path: str, kind: str = "node", batch_rows: int | None = None) -> DataFrame:
    """Apply the edit feed to the persistent table of one kind at ``table_path``.

    Creates the table from the current elements on first use. Feed rows are taken
    in ``feed_seq`` order after the last committed ``feed_seq``, optionally
    ``batch_rows`` sequence numbers at a time, so a stopped run resumes without
    loss, and a rerun with the same feed changes nothing. Returns the table's
    current elements.
    """
    if not et.table_exists(spark, table_path):
        et.create_table({"node": base_nodes, "way": base_ways}[kind](spark, data_dir), table_path, kind)
    start = et.applied_feed_seq(spark, table_path)
    feed = read_table(spark, data_dir, "edit_feed")
    bounds = feed.agg(F.min("feed_seq").alias("lo"), F.max("feed_seq").alias("hi")).first()
    if start is None and bounds["lo"] is not None:
        start = bounds["lo"] - 1
    while bounds["hi"] is not None and start < bounds["hi"]:
        stop = bounds["hi"] if batch_rows is None else min(bounds["hi"], start + batch_rows)
        batch = feed.filter((F.col("feed_seq") > start) & (F.col("feed_seq") <= stop))
        et.append_edits(spark, table_path, batch, stop, kind)
        start = stop
    return et.read_table(spark, table_path, kind)


def apply_edit_feed(spark: SparkSession, data_dir: str, table_path: str | None = None,
                    batch_rows: int | None = None) -> DataFrame:
    """The nodes table after applying the edit feed, as :func:`apply_edits` does."""
    return apply_edits(spark, data_dir, table_path or scratch_path(spark, "node-table"), "node", batch_rows)


def node_tag_changes_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node changed by a winning modify: keys whose values differ from before."""
    base = base_nodes(spark, data_dir)
    winners = node_winners(spark, data_dir).filter(F.col("action") == "modify")
    # A node that the feed itself created has no base row, and so no tags before.
    applied = winners.alias("w").join(base.alias("b"), "id", "left").filter(
        F.col("b.id").isNull() | (F.col("w.version") > F.coalesce(F.col("b.version"), F.lit(0)))
    )
    return ed.tag_differences(
        applied.select("id", F.col("b.tags").alias("tags")),
        applied.select("id", F.col("w.tags").alias("tags")),
    )


def sync_node_table(spark: SparkSession, data_dir: str, table_path: str | None = None,
                    batch_rows: int | None = None) -> DataFrame:
    """Apply the edit feed to the nodes table, then fold the edits into a new base.

    For tables read more often than edited; otherwise as :func:`apply_edit_feed`.
    """
    table_path = table_path or scratch_path(spark, "node-table")
    apply_edit_feed(spark, data_dir, table_path, batch_rows)
    et.compact_table(spark, table_path)
    return et.read_table(spark, table_path)


def _changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many rows were ``added`` and ``removed``; repeated rows count each time."""
    both = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    each = both.groupBy(*before.columns).agg(F.sum("_side").alias("more"))
    return each.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in (
        ("added", F.greatest("more", F.lit(0))), ("removed", F.greatest(-F.col("more"), F.lit(0))))])


def refresh_published_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bring the tables published at ``target`` up to date from the edit feed.

    Publishes the current elements first where nothing was published. The edits
    are folded into persistent tables below ``target/elements``, from which a new
    version of all five tables is published at once: readers see the old tables
    or the new ones. A stopped run resumes at the last committed edit, and a
    second run with the same feed publishes nothing. References to missing nodes
    and ways go to ``target/reports/<version>``. Returns (table, rows, added,
    removed), a changed row counting as one removed and one added. The element
    tables keep what the last edits replaced, so only changed elements are
    compared, and no published table is shuffled for it. All rows are compared if
    the name mapping changed too, another job published the tables, or more edits
    came after a stopped run.
    """
    target = target or scratch_path(spark, "published")
    feed, fixes = read_table(spark, data_dir, "edit_feed"), read_name_fixes(spark, data_dir)
    names = fixes.agg(F.sum(F.xxhash64("old_value", "new_value").cast("decimal(38,0)"))).first()[0]
    newest = feed.agg(F.max("feed_seq")).first()[0]
    paths = {kind: f"{target}/elements/{kind}" for kind in ("node", "way")}
    unedited = f"{names}/"  # what tables without any edits are made from; "/None" follows a feed without edits

    def tables(nodes: DataFrame, ways: DataFrame) -> dict[str, DataFrame]:
        return flat_tables(nodes.drop("tags"), nodes, ways, fixes)

    def versions(changed: bool = False) -> list[dict[str, DataFrame]]:
        """The five tables before the last edits and after them."""
        return [tables(*elements) for elements in zip(*[et.read_versions(spark, path, kind, changed) for kind, path in paths.items()])]

    for kind, path in paths.items():
        if not et.table_exists(spark, path):
            et.fold_edits(spark, path, feed, newest, kind, {"node": base_nodes, "way": base_ways}[kind](spark, data_dir))
    if pub.current_version(spark, target) is None:
        created = all(fold and fold[0] is None for fold in (et.last_fold(spark, path) for path in paths.values()))
        pub.publish(spark, versions()[0] if created else element_tables(spark, data_dir), target, unedited)
    before, source = pub.read_published(spark, target), pub.current_source(spark, target)
    for kind, path in paths.items():
        applied = et.applied_feed_seq(spark, path)
        if newest is not None and (applied is None or applied < newest):
            et.fold_edits(spark, path, feed if applied is None else feed.filter(F.col("feed_seq") > applied), newest, kind)
    applied = f"{names}/{et.applied_feed_seq(spark, paths['node'])}"
    if source == applied:
        same = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows", *[F.lit(0).cast("long").alias(c) for c in ("added", "removed")])
                for t, df in before.items()]
        return reduce(DataFrame.unionByName, same)
    version = pub.publish(spark, tables(*[et.read_table(spark, path, kind) for kind, path in paths.items()]), target, applied)
    after = pub.read_published(spark, target)
    q.check_foreign_keys(after).write.parquet(f"{target}/reports/{version}")
    folds = [et.last_fold(spark, path) for path in paths.values()]
    replaced = all(fold and (source == f"{names}/{fold[0]}" or (fold[0] is None and source == unedited)) for fold in folds)
    was, now = versions(changed=True) if replaced else (before, after)
    return reduce(DataFrame.unionByName, [
        after[t].agg(F.count(F.lit(1)).alias("rows")).join(_changed_rows(was[t], now[t])).select(F.lit(t).alias("table"), "*") for t in TABLE_ORDER])


# --- the same results as DuckDB SQL (shared parts in geowrangle.plans.elements) ---

_FEED_COLUMNS = ("feed_seq, kind, action, id, version, changeset, uid, \"user\", "
                 "timezone('UTC', edited_at) AS edited_at, timezone('UTC', received_at) AS received_at, lat, lon, tags, refs")
DEDUPE_EDIT_FEED_SQL = f"""SELECT {_FEED_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_seq) AS _r FROM edit_feed) WHERE _r = 1"""
_WINNERS = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, id
    ORDER BY version DESC, edited_at DESC, feed_seq DESC) AS _r FROM edit_feed) WHERE _r = 1"""
LATEST_EDIT_PER_ELEMENT_SQL = f"""SELECT kind, id, feed_seq, action, version, timezone('UTC', edited_at) AS edited_at
  FROM ({_WINNERS})"""
_APPLY_CTES = _e.TABLES_CTES + f""",
base AS (SELECT s.*, c.tags FROM shaped_nodes s JOIN current_nodes c USING (id)),
winners AS (SELECT * FROM ({_WINNERS}) WHERE kind = 'node'),
merged AS (
  SELECT b.id AS b_id, b.lat AS b_lat, b.lon AS b_lon, b."user" AS b_user, b.uid AS b_uid, b.version AS b_version,
         b.changeset AS b_changeset, b.timestamp AS b_timestamp, b.tags AS b_tags, w.*,
         w.id IS NOT NULL AND (b.id IS NULL OR w.version > coalesce(b.version, 0)) AS wins
  FROM base b FULL OUTER JOIN winners w ON b.id = w.id)
"""
APPLY_EDIT_FEED_SQL = "WITH " + _APPLY_CTES + """SELECT
  CASE WHEN wins THEN id ELSE b_id END AS id,
  CASE WHEN wins THEN lat ELSE b_lat END AS lat,
  CASE WHEN wins THEN lon ELSE b_lon END AS lon,
  CASE WHEN wins THEN "user" ELSE b_user END AS "user",
  CASE WHEN wins THEN uid ELSE b_uid END AS uid,
  CASE WHEN wins THEN version ELSE b_version END AS version,
  CASE WHEN wins THEN changeset ELSE b_changeset END AS changeset,
  CASE WHEN wins THEN strftime(timezone('UTC', edited_at), '%Y-%m-%dT%H:%M:%SZ') ELSE b_timestamp END AS timestamp,
  CASE WHEN wins THEN tags ELSE b_tags END AS tags
FROM merged WHERE NOT (wins AND action = 'delete')"""
NODE_TAG_CHANGES_FROM_FEED_SQL = "WITH " + _APPLY_CTES + """,
applied AS (SELECT id, b_tags, tags FROM merged WHERE wins AND action = 'modify'),
sides AS (
  SELECT id, t.k AS k, t.v AS v, 'old' AS side FROM (SELECT id, unnest(b_tags) AS t FROM applied)
  UNION ALL SELECT id, t.k, t.v, 'new' FROM (SELECT id, unnest(tags) AS t FROM applied)),
per_value AS (
  SELECT id, k, v, count(*) FILTER (WHERE side = 'old') AS n_old, count(*) FILTER (WHERE side = 'new') AS n_new
  FROM sides WHERE k IS NOT NULL AND v IS NOT NULL GROUP BY id, k, v)
SELECT id, k, min(v) FILTER (WHERE n_old > 0) AS old, min(v) FILTER (WHERE n_new > 0) AS new
FROM per_value GROUP BY id, k HAVING max(CASE WHEN n_old <> n_new THEN 1 ELSE 0 END) = 1"""
STREAM_APPLY_EDIT_FEED_SQL = APPLY_EDIT_FEED_SQL
SYNC_NODE_TABLE_SQL = APPLY_EDIT_FEED_SQL
STREAM_EDIT_COUNTS_HOURLY_SQL = f"""SELECT date_trunc('hour', edited_at) AS hour, action, count(*) AS n
  FROM ({DEDUPE_EDIT_FEED_SQL}) GROUP BY ALL"""
STREAM_CONTRIBUTOR_COUNTS_SQL = f"""SELECT uid, "user", n FROM (
  SELECT uid, "user", count(*) OVER (PARTITION BY uid) AS n,
         row_number() OVER (PARTITION BY uid ORDER BY edited_at DESC, feed_seq DESC) AS _r
  FROM ({DEDUPE_EDIT_FEED_SQL})) WHERE _r = 1"""
_NUMBER = "coalesce(try_cast(CASE WHEN regexp_matches(trim({0}), '^[0-9]+$') THEN trim({0}) END AS HUGEINT), 0)"
STREAM_APPLY_EDIT_FEED_WAYS_SQL = _e.WITH_TABLES + f""", winners AS (SELECT * FROM ({_WINNERS}) WHERE kind = 'way'),
merged AS (SELECT b.id AS b_id, b."user" AS b_user, b.uid AS b_uid, b.version AS b_version, b.changeset AS b_changeset,
    b.timestamp AS b_timestamp, b.tags AS b_tags, b.refs AS b_refs, w.*,
    w.id IS NOT NULL AND (b.id IS NULL OR w.version > {_NUMBER.format('b.version')}) AS wins
  FROM current_ways b FULL OUTER JOIN winners w ON b.id = w.id)
SELECT CASE WHEN wins THEN id ELSE b_id END AS id, CASE WHEN wins THEN "user" ELSE b_user END AS "user",
  CASE WHEN wins THEN uid ELSE b_uid END AS uid, CASE WHEN wins THEN CAST(version AS VARCHAR) ELSE b_version END AS version,
  CASE WHEN wins THEN changeset ELSE b_changeset END AS changeset,
  CASE WHEN wins THEN strftime(timezone('UTC', edited_at), '%Y-%m-%dT%H:%M:%SZ') ELSE b_timestamp END AS timestamp,
  CASE WHEN wins THEN tags ELSE b_tags END AS tags, coalesce(CASE WHEN wins THEN refs ELSE b_refs END, []) AS node_ids
FROM merged WHERE NOT (wins AND action = 'delete')"""
