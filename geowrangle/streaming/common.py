"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HDFS_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state on disk (RocksDB) when the session uses the default store.

    Deduplication by ``feed_seq`` keeps one key per edit ever seen; the
    in-memory default store would hold all of them on the heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "", HDFS_PROVIDER):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet rows; ``path`` may name a folder or one file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not path.endswith("/"):
        # A single file is read through a one-file glob so that its folder is the base path.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
