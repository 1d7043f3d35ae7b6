"""Streaming jobs over the edit feed.

The feed is read as a file stream. Counting jobs deduplicate by ``feed_seq``
in streaming state and keep complete aggregates whose size is bounded by hours
x actions or by editors, not by edits; each batch overwrites the result table,
so a replayed batch writes the same rows. The apply job appends each batch to
the nodes table, where edits that arrive twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.operators.elements import shape_way_nodes, shape_ways
from geowrangle.plans.edits import base_nodes, base_ways
from geowrangle.session import scratch_path
from geowrangle.sources import element_table as et
from geowrangle.sources import publish
from geowrangle.sources.tables import table_path
from geowrangle.streaming.common import prefer_rocksdb_state, read_stream, run_available


def _feed_stream(spark: SparkSession, feed_path: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(feed_path).schema
    return read_stream(spark, feed_path, schema, max_files)


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def utc_hour(ts):
    """Truncate a timestamp to its UTC hour, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def edit_counts_hourly(feed: DataFrame) -> DataFrame:
    """Edits per UTC hour of edit time and action; copies count once."""
    unique = feed.dropDuplicates(["feed_seq"])
    return unique.groupBy(utc_hour(F.col("edited_at")).alias("hour"), "action").agg(F.count(F.lit(1)).alias("n"))


def contributor_counts(feed: DataFrame) -> DataFrame:
    """Edits per uid (null is one group) with the name of its latest edit."""
    unique = feed.dropDuplicates(["feed_seq"])
    return unique.groupBy("uid").agg(
        F.max_by("user", F.struct("edited_at", "feed_seq")).alias("user"),
        F.count(F.lit(1)).alias("n"),
    )


def run_edit_counts_hourly(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Maintain hourly edit counts from the feed stream; returns the result table."""
    prefer_rocksdb_state(spark)
    agg = edit_counts_hourly(_feed_stream(spark, feed_path, max_files))
    run_available(agg.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(out_path)), checkpoint)
    return spark.read.parquet(out_path)


def run_contributor_counts(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Maintain per-editor edit counts from the feed stream; returns the result table."""
    prefer_rocksdb_state(spark)
    agg = contributor_counts(_feed_stream(spark, feed_path, max_files))
    run_available(agg.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(out_path)), checkpoint)
    return spark.read.parquet(out_path)


def run_apply_edit_feed(spark: SparkSession, base: DataFrame | None, feed_path: str, table: str, checkpoint: str,
                        max_files: int | None = None, kind: str = "node") -> DataFrame:
    """Apply the feed stream to the element table of one kind at ``table``; returns its current elements.

    ``base`` creates the table where there is none yet; a restart passes the
    same paths, with or without ``base``, and goes on with the table it finds.
    """
    if base is not None and not et.table_exists(spark, table):
        et.create_table(base, table, kind)

    def append(batch: DataFrame, batch_id: int) -> None:
        et.append_edits(batch.sparkSession, table, batch, kind=kind)

    stream = _feed_stream(spark, feed_path, max_files)
    run_available(stream.writeStream.foreachBatch(append), checkpoint)
    return et.read_table(spark, table, kind)


# --- jobs over a data folder --------------------------------------------------

def stream_edit_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly edit counts maintained from the feed read as a stream."""
    root = scratch_path(spark, "edit-counts-hourly")
    return run_edit_counts_hourly(spark, table_path(data_dir, "edit_feed"), f"{root}/out", f"{root}/checkpoint")


def stream_contributor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-editor edit counts maintained from the feed read as a stream."""
    root = scratch_path(spark, "contributor-counts")
    return run_contributor_counts(spark, table_path(data_dir, "edit_feed"), f"{root}/out", f"{root}/checkpoint")


def stream_apply_edit_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The nodes table after applying the feed read as a stream.

    The table and the stream's progress are kept below ``root``; a call with the
    same folder resumes there.
    """
    root = root or scratch_path(spark, "apply-edit-feed")
    return run_apply_edit_feed(spark, base_nodes(spark, data_dir), table_path(data_dir, "edit_feed"),
                               f"{root}/nodes", f"{root}/checkpoint")


def stream_apply_edit_feed_ways(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ways with their references after applying the feed read as a stream; resumes as :func:`stream_apply_edit_feed`.

    A way and its references are edited together. When the edits that are there
    have been applied, the tables ways and ways_nodes are published from that one
    state below ``root/tables``, where ``read_published`` finds them; readers
    never see one without the other. ``node_ids`` is empty where a way has no references.
    """
    root = root or scratch_path(spark, "apply-edit-feed-ways")
    ways = run_apply_edit_feed(spark, base_ways(spark, data_dir), table_path(data_dir, "edit_feed"),
                               f"{root}/ways", f"{root}/checkpoint", kind="way")
    state = str(et.state_number(spark, f"{root}/ways"))
    if publish.current_source(spark, f"{root}/tables") != state:
        publish.publish(spark, {"ways": shape_ways(ways), "ways_nodes": shape_way_nodes(ways)}, f"{root}/tables", state)
    return ways.withColumn("node_ids", F.coalesce("refs", F.array().cast("array<bigint>"))).drop("refs")
