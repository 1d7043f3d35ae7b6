"""Sampling an extract: every k-th element of each file, in document order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_EVERY = 30
# Sequence numbers per numbering bucket; seq is unique, so a bucket holds at most this many rows.
BUCKET_SPAN = 1 << 16


def positions_in_file(extract: DataFrame, span: int = BUCKET_SPAN) -> DataFrame:
    """Add ``position``: the 0-based index of each row within its file, by ``seq``.

    Rows are cut into buckets of ``span`` consecutive sequence numbers. A small
    table of rows per (file, bucket) gives each bucket's offset, and rows are
    numbered inside their bucket, so no window group exceeds ``span`` rows even
    when one file holds most of the extract, and nothing is materialised.
    """
    bucket = F.expr(f"seq div {int(span)}").alias("_bucket")
    rows = extract.select("*", bucket)
    counts = rows.groupBy("file", "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy("file").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file", "_bucket", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("file", "_bucket").orderBy("seq")
    numbered = rows.join(offsets, ["file", "_bucket"]).withColumn(
        "position", F.col("_offset") + F.row_number().over(within) - 1
    )
    return numbered.drop("_bucket", "_offset")


def sample_every_kth(extract: DataFrame, k: int = DEFAULT_EVERY) -> DataFrame:
    """Rows whose 0-based position within their file (by ``seq``) is divisible by ``k``.

    Positions count nodes, ways and relations together and include malformed
    rows. The result is the same for any split of the input.
    """
    numbered = positions_in_file(extract.select("seq", "file", "xml"))
    return numbered.filter(F.col("position") % k == 0).select("seq", "file", "xml")
