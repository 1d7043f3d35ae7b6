"""Questions about moments: what held at a time, and what happened close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(time: str) -> Column:
    return F.unix_date(F.to_date(F.timestamp_seconds(F.unix_seconds(time))))


def until_next(events: DataFrame, key: str, time: str, name: str) -> DataFrame:
    """Events with the ``time`` of the next event of their ``key`` as ``name``, null for the last; times don't repeat within a key.

    As in :func:`as_of`, a key with very many events is spread over its days.
    """
    rows = events.withColumn("_day", _day(time))
    firsts = rows.groupBy(key, "_day").agg(F.min(time).alias("_first"))
    later = firsts.select(key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_later"))
    today = rows.withColumn(name, F.lead(time).over(Window.partitionBy(key, "_day").orderBy(time)))
    return today.join(later, [key, "_day"]).withColumn(name, F.coalesce(name, "_later")).select(*events.columns, name)


def as_of(questions: DataFrame, events: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Each question with the greatest ``state`` among the events of its ``key`` up to its ``time``, that moment included; null without any.

    Both tables have ``key`` and the timestamp ``time``; the events have
    ``state``, any type that has an order. Rows meet by key and day, so a key
    with very many rows is spread over the days. A row for each key and day
    carries the state of the days before.
    """
    kind = events.schema[state].dataType
    rows = questions.withColumn(state, F.lit(None).cast(kind)).withColumn("_asks", F.lit(1)).unionByName(
        events.select(key, time, state, F.lit(0).alias("_asks")), allowMissingColumns=True).withColumn("_day", _day(time))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(F.max(state).alias("_last"), F.max("_asks").alias("_asked"))
    carried = days.select(key, "_day", "_asked", F.max("_last").over(earlier).alias("_before")).filter("_asked = 1").drop("_asked")
    so_far = Window.partitionBy(key, "_day").orderBy(time, "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    today = rows.withColumn(state, F.max(state).over(so_far)).filter("_asks = 1")
    return today.join(carried, [key, "_day"], "left").withColumn(state, F.greatest(state, "_before")).select(*questions.columns, state)


def close_pairs(events: DataFrame, keys: list[str], time: str, order: str, seconds: int, differ: Column) -> DataFrame:
    """Every pair of events with equal ``keys`` that lie at most ``seconds`` apart, once, as the structs ``a`` (earlier) and ``b``.

    At equal times the one with the smaller ``order`` comes first. Time is cut into
    bins as long as the window: an event meets those of its own bin and the next.
    ``differ`` is one more condition on a and b.
    """
    width = seconds * 1_000_000
    row = events.select(*keys, F.struct("*").alias("e"), F.expr(f"unix_micros({time}) div {width} - CAST(unix_micros({time}) < 0 AS int)").alias("bin"))
    first = row.select(*keys, F.col("e").alias("a"), F.explode(F.array("bin", F.col("bin") + 1)).alias("bin"))
    second = row.select(*keys, F.col("e").alias("b"), "bin")
    in_order = F.struct(f"a.{time}", f"a.{order}") < F.struct(f"b.{time}", f"b.{order}")
    near = F.unix_micros(f"b.{time}") - F.unix_micros(f"a.{time}") <= width
    return first.join(second, [*keys, "bin"]).filter(in_order & near & differ).select(*keys, "a", "b")
