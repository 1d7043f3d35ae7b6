"""The map cut into tiles, as viewers load it."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.operators import elements as el
from geowrangle.operators import tags as tg
from geowrangle.plans import elements as _e
from geowrangle.plans.network import way_lines
from geowrangle.session import cut_lineage, scratch_path
from geowrangle.sources.publish import publish_results
from geowrangle.sources.tables import read_name_fixes, read_table

ZOOM = 12
#: About how many rows a file of tiles has, so that a task can sort them in memory.
FILE_ROWS = 250_000
#: Pages hold several tiles: whether a column gets a dictionary depends on how often values repeat in its first page.
FILE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 8 << 20, "parquet.page.size": 8 << 20, "parquet.page.row.count.limit": 100_000}


def _column(lon: Column, tiles: int) -> Column:
    return F.floor((lon + 180) / 360 * tiles).cast("int")


def _row(lat: Column, tiles: int) -> Column:
    return F.floor((1 - F.asinh(F.tan(F.radians(lat))) / pi) / 2 * tiles).cast("int")


def _on_map(lat: Column, lon: Column) -> Column:
    return lat.between(-85, 85) & (lon >= -180) & (lon < 180)


def line_tiles(lines: DataFrame, tiles: int) -> DataFrame:
    """The tiles that each line (id, points) touches, once each: id, x, y.

    Points off the map are left out and the others joined. A step between two
    points is cut at the borders of tile columns; each piece then covers the rows between its ends.
    """
    kept = lines.select("id", F.filter("points", lambda p: _on_map(p["lat"], p["lon"])).alias("p")).filter(F.size("p") > 0)
    # The first point is also a step of its own, for lines of one point.
    steps = kept.select("id", F.explode(F.zip_with(F.concat(F.slice("p", 1, 1), F.slice("p", F.lit(1), F.size("p") - 1)), "p", lambda a, b: F.struct(
        F.when(a["lon"] <= b["lon"], a).otherwise(b).alias("a"), F.when(a["lon"] <= b["lon"], b).otherwise(a).alias("b")))).alias("s")).select("id", "s.*")
    columns = steps.withColumn("x", F.explode(F.sequence(_column(F.col("a.lon"), tiles), _column(F.col("b.lon"), tiles))))

    def lat_at(border: Column, end: str) -> Column:
        """Where the step crosses a border, or its end where it doesn't reach it."""
        inside = (border > F.col("a.lon")) & (border < F.col("b.lon"))
        share = (border - F.col("a.lon")) / F.nullif(F.col("b.lon") - F.col("a.lon"), F.lit(0.0))
        return F.when(inside, F.col("a.lat") + share * (F.col("b.lat") - F.col("a.lat"))).otherwise(F.col(f"{end}.lat"))

    left, right = (_row(lat_at((F.col("x") + i) * 360 / tiles - 180, end), tiles) for i, end in enumerate("ab"))
    return columns.select("id", "x", F.explode(F.sequence(F.least(left, right), F.greatest(left, right))).alias("y")).distinct()


def map_tiles(spark: SparkSession, data_dir: str, out_dir: str | None = None, zoom: int = ZOOM) -> DataFrame:
    """The tagged nodes and the ways that each web-map tile shows: x, y, kind, id.

    The table ``tiles`` under ``out_dir`` also has each element's cleaned ``tags`` and its
    ``points``. Its files are sorted by tile, so a reader that filters by x and y
    skips the row groups of other tiles. An element goes once to the file of its
    first tile and is copied for its other tiles there, so long lines are not
    shuffled for every tile, and their copies share one dictionary.
    """
    tiles = 1 << zoom

    listed = F.sort_array(F.collect_list(F.struct("key", "value", "type"))).alias("tags")
    # Positions stay with the tags, so that nodes are shuffled once for both.
    spots = el.shape_nodes(_e.load_current_nodes(spark, data_dir), "tags").filter(_on_map(F.col("lat"), F.col("lon")) & F.col("id").isNotNull())
    raw_tags = spots.select("id", "lat", "lon", F.inline("tags")).dropna(subset=["k", "v"])
    tagged = tg.clean_tags(raw_tags, read_name_fixes(spark, data_dir)).groupBy("id").agg(F.any_value("lat").alias("lat"), F.any_value("lon").alias("lon"), listed)
    tile = F.struct(_column(F.col("lon"), tiles).alias("x"), _row(F.col("lat"), tiles).alias("y"))
    nodes = tagged.select(F.array(tile).alias("tiles"), F.lit("node").alias("kind"), "id", "tags", F.array(F.struct("lat", "lon")).alias("points"))
    lines = cut_lineage(way_lines(spark, data_dir).select("id", "points"))
    touched = cut_lineage(line_tiles(lines, tiles).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("x", "y"))).alias("tiles")))
    ways = touched.join(lines, "id").join(_e.shape_way_tags(spark, data_dir).groupBy("id").agg(listed), "id", "left").select("tiles", F.lit("way").alias("kind"), "id", "tags", "points")
    rows = (touched.agg(F.sum(F.size("tiles"))).first()[0] or 0) + read_table(spark, data_dir, "map_nodes").count()
    placed = nodes.unionByName(ways).repartitionByRange(rows // FILE_ROWS + 1, F.col("tiles")[0], "kind", "id")
    key = ["x", "y", "kind", "id"]
    ordered = placed.select(F.inline("tiles"), "kind", "id", "tags", "points").sortWithinPartitions(*key)
    found = publish_results(spark, {"tiles": ordered}, out_dir or scratch_path(spark, "map-tiles"), FILE_OPTIONS)
    return found["tiles"].select(*key)
