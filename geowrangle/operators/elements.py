"""Current elements and the flat element tables.

Raw rows repeat: exact copies and older versions of one id occur. The current
row of an id is picked by a window over the id, so each id's rows meet in one
task after one hash shuffle on ``id``; groups are tiny, so no task holds much.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geowrangle.functions.cleaning import parse_decimal, parse_version_int, version_number

NODE_COLUMNS = ["id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp"]
WAY_COLUMNS = ["id", "user", "uid", "version", "changeset", "timestamp"]


def _lists(lists: tuple[str, ...], wanted: Callable[[Column], Column] | None) -> list[Column]:
    """The list columns, tags reduced to the ``wanted`` ones, and a hash of each whole list to break ties by."""
    kept = [F.filter(c, wanted).alias(c) if wanted is not None and c == "tags" else F.col(c) for c in lists]
    return kept + [F.xxhash64(F.size(c), c).alias(f"_{c}") for c in lists]


def _latest(rows: DataFrame, order: list[str], lists: tuple[str, ...]) -> DataFrame:
    # Rows equal in the ranking fields but different elsewhere are ordered on
    # the remaining columns so the pick never depends on arrival order.
    ties = ["user", "uid", "changeset", "version", *[f"_{c}" for c in lists]]
    w = Window.partitionBy("id").orderBy(version_number("version").desc(), *[F.col(c).desc_nulls_last() for c in [*order, *ties]])
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank", *[f"_{c}" for c in lists])


def current_nodes(map_nodes: DataFrame, lists: tuple[str, ...] = ("tags",),
                  wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per node id: highest version, then greatest timestamp, lat, lon text.

    Only the list columns in ``lists`` are returned and break the last ties, so
    that the others are neither read nor shuffled. With ``wanted``, a condition
    on a tag, other tags are dropped before the shuffle; the same row is picked.
    """
    return _latest(map_nodes.select(*NODE_COLUMNS, *_lists(lists, wanted)), ["timestamp", "lat", "lon"], lists)


def current_ways(map_ways: DataFrame, lists: tuple[str, ...] = ("refs", "tags"),
                 wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per way id: highest version, then greatest timestamp text; ``lists`` and ``wanted`` as for nodes."""
    return _latest(map_ways.select(*WAY_COLUMNS, *_lists(lists, wanted)), ["timestamp"], lists)


def current_relations(map_relations: DataFrame) -> DataFrame:
    """One row per relation id, by the same rule as ways."""
    lists = ("members", "tags")
    return _latest(map_relations.select(*WAY_COLUMNS, *_lists(lists, None)), ["timestamp"], lists)


def shape_nodes(nodes: DataFrame, *more: str) -> DataFrame:
    """The typed nodes table: lat/lon as plain decimals, version as int; ``more`` columns follow unchanged."""
    return nodes.select(
        "id",
        parse_decimal("lat").alias("lat"),
        parse_decimal("lon").alias("lon"),
        "user",
        "uid",
        parse_version_int("version").alias("version"),
        "changeset",
        "timestamp",
        *more,
    )


def shape_ways(ways: DataFrame) -> DataFrame:
    """The ways table: six columns, version kept as text."""
    return ways.select("id", "user", "uid", "version", "changeset", "timestamp")


def shape_way_nodes(ways: DataFrame, literal_positions: bool = False) -> DataFrame:
    """One row per element of ``refs`` with its 0-based position in the way.

    With ``literal_positions`` the first position is 0 and every later one 1,
    reproducing an old numbering bug that downstream tables may depend on.
    """
    exploded = ways.select("id", F.posexplode("refs").alias("position", "node_id"))
    position = F.least(F.col("position"), F.lit(1)) if literal_positions else F.col("position")
    return exploded.select("id", "node_id", position.cast("int").alias("position"))
