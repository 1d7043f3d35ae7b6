"""Publishing element tables together as one consistent version.

A publish writes every table of a new version into its own folder, checks the
primary keys on the written files, and only then appends a commit marker.
Readers take the newest committed version, so they see the old tables or the
new ones, never a mix; a failed publish leaves no marker and is never read.
Earlier versions stay on storage until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from geowrangle.operators.quality import assert_unique_ids
from geowrangle.schemas import TABLE_COLUMNS, TABLE_ORDER

COMMITS = "_commits"
COMMIT_SCHEMA = "version string, source string"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, target: str, version: str, source: str | None) -> None:
    # The marker becomes visible only when its write job commits.
    spark.createDataFrame([(version, source)], COMMIT_SCHEMA).write.mode("append").parquet(f"{target.rstrip('/')}/{COMMITS}")


def publish_results(spark: SparkSession, tables: dict[str, DataFrame], target: str, options: dict[str, str | int] | None = None) -> dict[str, DataFrame]:
    """Write tables of any columns as a new version under ``target``, which takes the place of the last one; returns them as written.

    :func:`read_published` reads them later by their names. ``options`` are those of Spark's Parquet writer.
    """
    version = _new_version()
    for name, df in tables.items():
        df.write.mode("errorifexists").options(**(options or {})).parquet(f"{target.rstrip('/')}/{version}/{name}")
    _commit(spark, target, version, None)
    return {name: spark.read.parquet(f"{target.rstrip('/')}/{version}/{name}") for name in tables}


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in TABLE_COLUMNS[table]])


def publish(spark: SparkSession, tables: dict[str, DataFrame], target: str, source: str | None = None) -> str:
    """Write a new version of the given element tables under ``target`` and commit it.

    ``source`` may name the state that the tables were made from; it is
    committed with them.

    Raises ``ValueError`` before committing when ``nodes.id`` or ``ways.id``
    repeats. Returns the committed version name.
    """
    version = _new_version()
    base = f"{target.rstrip('/')}/{version}"
    names = [t for t in TABLE_ORDER if t in tables]
    for table in names:
        _typed(tables[table], table).write.mode("errorifexists").parquet(f"{base}/{table}", compression="zstd")
    for table in {"nodes", "ways"}.intersection(names):
        assert_unique_ids(spark.read.parquet(f"{base}/{table}"), table)
    _commit(spark, target, version, source)
    return version


def _newest(spark: SparkSession, target: str) -> Row | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{target.rstrip('/')}/{COMMITS}").orderBy(F.col("version").desc()).first()
    except Exception as exc:  # no commit folder yet: nothing published
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def current_version(spark: SparkSession, target: str) -> str | None:
    """The newest committed version under ``target``, or None."""
    newest = _newest(spark, target)
    return newest and newest["version"]


def current_source(spark: SparkSession, target: str) -> str | None:
    """The state that the newest committed version was made from, if it was named."""
    newest = _newest(spark, target)
    return newest and newest["source"]


def read_published(spark: SparkSession, target: str, tables: list[str] = TABLE_ORDER) -> dict[str, DataFrame]:
    """The tables of the newest committed version."""
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing published under {target}")
    base = f"{target.rstrip('/')}/{version}"
    return {table: spark.read.parquet(f"{base}/{table}") for table in tables}
