"""Answers from small summaries that are kept and merged, instead of from all rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.plans import elements as _e
from geowrangle.plans.network import lines_of
from geowrangle.session import scratch_path

#: Size of a quantile summary: ranks are wrong by about 0.3 %, merged summaries included.
QUANTILE_SIZE = 1000
#: Base-2 logarithm of the editors that a region's summary holds; beyond that, sums and shares are wrong by about 0.4 %.
EDITORS_LOG = 16


def daily_road_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary for each day and road class: day, class, ways, total_m and a mergeable sketch of the lengths.

    The day is that of the road's timestamp. A road with several classes counts once in each.
    """
    classes = F.array_distinct(F.transform(F.filter("tags", lambda t: t["k"].eqNullSafe("highway") & t["v"].isNotNull()), lambda t: t["v"]))
    roads = _e.load_current_ways(spark, data_dir).select("id", "refs", F.substring("timestamp", 1, 10).alias("day"), classes.alias("classes")).filter(F.size("classes") > 0)
    lengths = roads.select("id", "day", F.explode("classes").alias("class")).join(lines_of(spark, data_dir, roads).select("id", "length_m"), "id")
    return lengths.groupBy("day", "class").agg(
        F.count("*").alias("ways"), F.sum("length_m").alias("total_m"), F.kll_sketch_agg_double("length_m", F.lit(QUANTILE_SIZE)).alias("lengths"))


def merge_road_lengths(days: DataFrame) -> DataFrame:
    """Roads, total length, median and upper quantiles of each class, from daily summaries alone."""
    merged = days.groupBy("class").agg(F.sum("ways").alias("ways"), F.sum("total_m").alias("total_m"), F.kll_merge_agg_double("lengths", F.lit(QUANTILE_SIZE)).alias("lengths"))
    return merged.select("class", "ways", "total_m", *[F.kll_sketch_get_quantile_double("lengths", F.lit(q)).alias(name) for name, q in (("median_m", 0.5), ("p90_m", 0.9), ("p99_m", 0.99))])


def road_lengths_by_class(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Road lengths of every class: class, ways, total_m, median_m, p90_m, p99_m.

    Writes the daily summaries to ``out_dir`` and answers from them, so that a
    new day only adds its own. Quantiles are approximate.
    """
    out_dir = out_dir or scratch_path(spark, "road-lengths")
    daily_road_lengths(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return merge_road_lengths(spark.read.parquet(out_dir))


def region_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summary of the editors in each region of 0.1 by 0.1 degrees: row, col and a sketch that can be joined and intersected."""
    nodes = _e.shape_nodes(spark, data_dir).filter("lat is not null and lon is not null and uid is not null")
    return nodes.groupBy(F.floor(F.col("lat") * 10).cast("int").alias("row"), F.floor(F.col("lon") * 10).cast("int").alias("col")).agg(
        F.theta_sketch_agg("uid", F.lit(EDITORS_LOG)).alias("editors"))


def editors_shared_by_regions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many editors neighbouring regions share, and how many work in only one of them.

    Writes one summary for each region to ``out_dir``, from which any pair can
    be answered. Returns row_a, col_a, row_b, col_b, shared, only_a and only_b;
    regions that touch at a side or corner are neighbours.
    """
    out_dir = out_dir or scratch_path(spark, "region-editors")
    region_editors(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    regions = spark.read.parquet(out_dir)
    # Each pair is met once, from the region that comes first.
    steps = F.explode(F.array(*[F.struct((F.col("row") + r).alias("row_b"), (F.col("col") + c).alias("col_b")) for r, c in ((0, 1), (1, -1), (1, 0), (1, 1))]))
    first = regions.select(F.col("row").alias("row_a"), F.col("col").alias("col_a"), F.col("editors").alias("a"), steps.alias("s")).select("*", "s.*").drop("s")
    pairs = first.join(regions.select(F.col("row").alias("row_b"), F.col("col").alias("col_b"), F.col("editors").alias("b")), ["row_b", "col_b"])
    return pairs.select("row_a", "col_a", "row_b", "col_b", *[F.theta_sketch_estimate(x).cast("double").alias(name) for name, x in (
        ("shared", F.theta_intersection("a", "b")), ("only_a", F.theta_difference("a", "b")), ("only_b", F.theta_difference("b", "a")))])
