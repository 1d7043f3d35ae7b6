"""Editors' working sessions, followed as edits arrive.

Edits come in the order in which they were received. One that was made more
than a day earlier is late and set aside. So a session is finished once nothing
that can still arrive can join it: it is written out, and its edits leave the
state. The state is a table of the edits of open sessions, written by every
batch in turn to one of two folders, so that a repeated batch finds the state
that it began with.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geowrangle.session import scratch_path
from geowrangle.sources.tables import table_path
from geowrangle.streaming.common import read_stream, run_available

#: A session goes on while each edit is made at most so long after the one before.
PAUSE_S = 3600
#: An edit that is received later than this after it was made belongs to no session.
LATE_S = 24 * 3600

_STATE = "feed_seq long, uid long, kind string, id long, edited_at timestamp, received_at timestamp, late boolean, batch long"


def sessions(edits: DataFrame, pause_s: int = PAUSE_S) -> DataFrame:
    """Runs of edits of one ``uid``, null being one too: uid, started, ended, edits, elements.

    Edits of one pause's length belong together, so runs are found among one row
    for each editor and such a slot, and a busy editor's edits are never gathered.
    """
    width = pause_s * 1_000_000
    slotted = edits.withColumn("slot", F.floor(F.unix_micros("edited_at") / width))
    slots = slotted.groupBy("uid", "slot").agg(F.min("edited_at").alias("first"), F.max("edited_at").alias("last"))
    in_order = Window.partitionBy("uid").orderBy("slot")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > width
    runs = slots.select(F.col("uid").alias("of"), F.col("slot").alias("at"), F.coalesce(apart, F.lit(True)).cast("int").alias("new")).withColumn(
        "run", F.sum("new").over(Window.partitionBy("of").orderBy("at")))
    return slotted.join(runs, F.col("uid").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at"))).groupBy("uid", "run").agg(
        F.min("edited_at").alias("started"), F.max("edited_at").alias("ended"), F.count("*").alias("edits"),
        F.count_distinct("kind", "id").alias("elements")).drop("run")


def _read(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table that a batch may not have written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _take_batch(batch: DataFrame, number: int, root: str, pause_s: int, late_s: int) -> None:
    spark = batch.sparkSession
    state = _read(spark, f"{root}/open-{(number + 1) % 2}", _STATE)
    unique = batch.dropDuplicates(["feed_seq"]).join(state.select("feed_seq"), "feed_seq", "left_anti")
    late = F.unix_micros("received_at") - F.unix_micros("edited_at") > late_s * 1_000_000
    unique.filter(late).select(*batch.columns).write.mode("overwrite").parquet(f"{root}/late/batch={number}")

    new = unique.select("feed_seq", "uid", "kind", "id", "edited_at", "received_at", late.alias("late"))
    known = state.drop("batch").union(new)
    now = known.agg(F.max("received_at")).first()[0]
    if now is None:
        return
    # What arrives from now on was made late_s ago at most, and joins sessions that ended pause_s before that.
    open_ = F.unix_micros("ended") >= F.unix_micros(F.lit(now)) - (late_s + pause_s) * 1_000_000
    found = sessions(known.filter("not late"), pause_s)
    found.filter(~open_).write.mode("overwrite").parquet(f"{root}/finished/batch={number}")
    alive = found.filter(open_).groupBy(F.col("uid").alias("of")).agg(F.min("started").alias("since"))
    # Open sessions of an editor come after all finished ones. Copies of late edits can only follow at once.
    kept = known.filter("not late").join(alive, F.col("uid").eqNullSafe(F.col("of")) & (F.col("edited_at") >= F.col("since"))).drop("of", "since")
    rest = kept.union(known.filter(F.col("late") & (F.col("received_at") == F.lit(now))))
    rest.withColumn("batch", F.lit(number).cast("long")).write.mode("overwrite").parquet(f"{root}/open-{number % 2}")


def run_editing_sessions(spark: SparkSession, feed_path: str, root: str, max_files: int | None = None,
                         pause_s: int = PAUSE_S, late_s: int = LATE_S) -> DataFrame:
    """Take in everything that has arrived, and return all sessions so far, open ones included.

    Finished sessions are kept in ``root/finished``, late edits, unchanged, in
    ``root/late``. A call with the same ``root`` goes on where the last one stopped.
    """
    stream = read_stream(spark, feed_path, spark.read.parquet(feed_path).schema, max_files)
    run_available(stream.writeStream.foreachBatch(lambda batch, number: _take_batch(batch, number, root, pause_s, late_s)), f"{root}/checkpoint")
    last = _read(spark, f"{root}/open-0", _STATE).union(_read(spark, f"{root}/open-1", _STATE))
    number = last.agg(F.max("batch")).first()[0]
    still_open = sessions(last.filter((F.col("batch") == F.lit(number)) & ~F.col("late")), pause_s)
    return _read(spark, f"{root}/finished", still_open.schema).select(*still_open.columns).union(still_open)


def stream_editing_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Sessions of all editors in the edit feed, read as a stream: uid, started, ended, edits, elements."""
    return run_editing_sessions(spark, table_path(data_dir, "edit_feed"), root or scratch_path(spark, "editing-sessions"))


# --- the same result as DuckDB SQL ---

STREAM_EDITING_SESSIONS_SQL = f"""WITH edits AS (
  SELECT DISTINCT ON (feed_seq) uid, kind, id, timezone('UTC', edited_at) AS made FROM edit_feed
  WHERE epoch_us(received_at) - epoch_us(edited_at) <= {LATE_S * 1_000_000}),
marked AS (SELECT *, coalesce(epoch_us(made) - lag(epoch_us(made)) OVER (PARTITION BY uid ORDER BY made) > {PAUSE_S * 1_000_000}, true) AS begins FROM edits),
runs AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY uid ORDER BY made RANGE UNBOUNDED PRECEDING) AS run FROM marked)
SELECT uid, min(made) AS started, max(made) AS ended, count(*) AS edits, count(DISTINCT (kind, id)) AS elements FROM runs GROUP BY uid, run"""
