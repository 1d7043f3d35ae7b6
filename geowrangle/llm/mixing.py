"""Mixes the sources of a corpus to target sizes without sorting it.

Every document has a fixed hash. A source's documents with a hash below a
threshold are taken, and the threshold is found from histograms: words summed by
source and hash bucket show the bucket in which the target is met, and only that
bucket's documents are summed again by finer buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geowrangle.session import cut_lineage, scratch_path
from geowrangle.sources.tables import read_table

#: Weights of the sources in code-point order, over and over.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of the corpus, and of a source's part as a share of the source.
MIX_SHARE, SOURCE_LIMIT = 1.5, 2.0
#: Bits of the hash that one histogram tells apart.
BUCKET_BITS = 10

#: A word, which stands between ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep``, ``source``, ``size`` (words between ASCII white space; null text: 0) and ``draw`` (a hash of doc_id and text)."""
    return docs.select(*keep, "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("draw"))


def source_targets(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, limit: float = SOURCE_LIMIT) -> DataFrame:
    """``source``, ``source_size`` and ``target``: sizes in proportion to the weights, none above ``limit`` times its source.

    What a source cannot give is shared by the others by weight. In the order
    of limit by weight, a source stops at its limit if an equal share of what the
    sources before it left would take it there.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everywhere = by_need.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sized = (rows.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("weight", F.element_at(cycle, (F.row_number().over(in_order) - 1) % len(weights) + 1))
             .withColumn("most", F.col("source_size") * F.lit(float(limit))))
    total = F.sum("source_size").over(everywhere) * F.lit(float(share))
    left = total - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = sized.withColumn("full", F.col("most") / F.col("weight") <= left / weight_left).withColumn("total", total)
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everywhere), F.lit(0.0))
    shared = F.try_divide(rest, F.sum(F.when(~F.col("full"), F.col("weight"))).over(everywhere))
    return full.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * shared).alias("target"))


def take_plan(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to the targets how often all documents are taken (``times``) and the ``draw`` below which they are taken once more (``below``).

    The documents below the threshold hold the number of words nearest to the
    rest of the target. The plan is written, so that Spark knows its size when
    it is joined.
    """
    times = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    open_ = cut_lineage(targets.withColumn("times", times).withColumn("rest", F.col("target") - F.col("times") * F.col("source_size"))
                        .withColumn("low", F.lit(-(1 << 63))))
    base, done, now, bits = open_, None, rows.filter("size > 0").select("source", "size", "draw"), 64
    now = now.withColumn("low", F.lit(-(1 << 63)))
    while True:
        bits = max(0, bits - BUCKET_BITS)
        # Buckets of 2^bits hashes; "low" is the first hash of one.
        bucket = F.shiftleft(F.shiftright("draw", bits), bits)
        summed = now.groupBy("source", "low", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("draw").alias("first"), F.max("draw").alias("final"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        state = open_.select(F.col("source").alias("s"), F.col("low").alias("l"), "rest")
        met = (summed.join(state, F.col("source").eqNullSafe(F.col("s")) & (F.col("low") == F.col("l"))).withColumn("upto", upto)
               .filter((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
               .withColumn("rest", F.col("rest") - F.col("upto") + F.col("words")))
        met = cut_lineage(met.select("source", "bucket", "words", "first", "final", "rest"))
        # A bucket with a single hash is taken if that comes nearer to the target.
        ended = met.filter("first = final").select("source", F.when(F.col("words") - F.col("rest") < F.col("rest"), F.col("first") + 1)
                                                   .otherwise(F.col("first")).alias("below"))
        done = ended if done is None else done.union(ended)
        open_ = met.filter("first != final").select("source", F.col("bucket").alias("low"), "rest")
        if open_.isEmpty():
            break
        inside = open_.select(F.col("source").alias("s"), F.col("low").alias("inside"))
        now = cut_lineage(now.withColumn("low", bucket).join(inside, F.col("source").eqNullSafe(F.col("s")) & (F.col("low") == F.col("inside")))
                          .select("source", "size", "draw", "low"))
    plan = base.join(done.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
    path = scratch_path(rows.sparkSession, "mix-plan")
    plan.select(F.col("source").alias("of_source"), "source_size", "target", "times", "below").coalesce(1).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def mix(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, limit: float = SOURCE_LIMIT) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``taken`` to measured documents.

    ``taken`` counts the words that the mix takes, repeats included: each
    document is taken whole, as often as its source's target asks. Documents
    without words are taken 0 words. A null source is a source of its own, the
    last one. Rows equal in doc_id and text are taken alike. An empty table
    gives no rows.
    """
    plan = take_plan(rows, source_targets(rows, weights, share, limit))
    once_more = F.coalesce((F.col("draw") < F.col("below")).cast("int"), F.lit(0))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("taken", F.col("size") * (F.col("times") + once_more)).drop("of_source", "times", "below"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken."""
    rows = cut_lineage(measured(read_table(spark, data_dir, "documents"), "doc_id"))
    return mix(rows).select("doc_id", "size", "source_size", "target", "taken")


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns, each as often as it is taken."""
    sizes = cut_lineage(measured(docs))
    plan = take_plan(sizes, source_targets(sizes))
    packed = docs.select(F.struct("*").alias("row"), "source", F.xxhash64("doc_id", "text").alias("draw"),
                         F.coalesce(F.rlike("text", F.lit(_WORD)), F.lit(False)).alias("any_word"))
    times = F.col("times") + F.coalesce((F.col("draw") < F.col("below")).cast("int"), F.lit(0))
    return (packed.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).filter("any_word")
            .select(F.explode(F.array_repeat("row", times.cast("int"))).alias("row")).select("row.*"))
