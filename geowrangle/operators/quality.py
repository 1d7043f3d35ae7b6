"""Validation and integrity checks, reported as tables of violations.

Nothing here drops data: every check returns the offending rows or counts so
the caller decides. Checks are per-row projections plus one aggregate, so they
add at most one shuffle each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geowrangle.functions.cleaning import parse_decimal
from geowrangle.schemas import FOREIGN_KEYS, NOT_NULL_COLUMNS


def _violation(cond: Column, field: str, error: str) -> Column:
    return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(error).alias("error")))


def node_field_violations(nodes: DataFrame) -> Column:
    """Array of (field, error) for one raw node row: nulls and bad coordinates."""
    checks = [_violation(F.col(f).isNull(), f, "missing")
              for f in ["id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp"]]
    checks += [_violation(F.col(f).isNotNull() & parse_decimal(f).isNull(), f, "bad_type") for f in ["lat", "lon"]]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def way_field_violations() -> Column:
    checks = [_violation(F.col(f).isNull(), f, "missing")
              for f in ["id", "user", "uid", "version", "changeset", "timestamp"]]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _in_table(violations: Column, table: str) -> Column:
    return F.transform(violations, lambda x: F.struct(F.lit(table).alias("table"), x["field"].alias("field"), x["error"].alias("error")))


def _missing_in(items: Column, missing, field: str) -> Column:
    """One violation for each list item where ``missing`` holds; none for a null list."""
    violation = F.struct(F.lit(field).alias("field"), F.lit("missing").alias("error"))
    return F.coalesce(F.transform(F.filter(items, missing), lambda _: violation), F.array().cast("array<struct<field:string,error:string>>"))


def _tag_violations() -> Column:
    tags = F.col("tags")
    return F.concat(_missing_in(tags, lambda t: t["k"].isNull(), "k"), _missing_in(tags, lambda t: t["v"].isNull(), "v"))


def validate_records(map_nodes: DataFrame, map_ways: DataFrame, strict: bool = False) -> DataFrame:
    """Every missing or mistyped field of raw node and way rows, repeats included.

    Each table is read once: a row's violations are gathered in one list.
    Returns (table, id, field, error, n). With ``strict`` the job fails with the
    first violating row it meets instead (``raise_error`` inside the plan).
    """
    of_nodes = F.concat(_in_table(node_field_violations(map_nodes), "nodes"), _in_table(_tag_violations(), "nodes_tags"))
    of_ways = F.concat(
        _in_table(way_field_violations(), "ways"), _in_table(_tag_violations(), "ways_tags"),
        _in_table(_missing_in(F.col("refs"), lambda r: r.isNull(), "node_id"), "ways_nodes"),
    )
    rows = (
        map_nodes.select("id", F.explode(of_nodes).alias("x"))
        .unionByName(map_ways.select("id", F.explode(of_ways).alias("x")))
        .select("x.table", "id", "x.field", "x.error")
    )
    if strict:
        msg = F.concat_ws(" ", F.lit("invalid record:"), "table", F.col("id").cast("string"), "field", "error")
        rows = rows.filter(F.raise_error(msg).isNull())
    return rows.groupBy("table", "id", "field", "error").agg(F.count(F.lit(1)).alias("n"))


def quarantine_nodes(map_nodes: DataFrame) -> DataFrame:
    """Raw node rows that fail validation, with sorted distinct ``field:error`` reasons.

    A narrow projection and filter: no shuffle, repeats kept.
    """
    reasons = F.array_sort(F.array_distinct(F.transform(
        node_field_violations(map_nodes), lambda x: F.concat(x["field"], F.lit(":"), x["error"])
    )))
    return map_nodes.select("id", "lat", "lon", reasons.alias("reasons")).filter(F.size("reasons") > 0)


def valid_nodes(map_nodes: DataFrame) -> DataFrame:
    """The complement of :func:`quarantine_nodes`: rows with no node field problem."""
    return map_nodes.filter(F.size(node_field_violations(map_nodes)) == 0)


def check_primary_keys(map_nodes: DataFrame, map_ways: DataFrame) -> DataFrame:
    """Ids occurring in more than one raw row: (table, id, n)."""
    def dupes(df: DataFrame, table: str) -> DataFrame:
        counts = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        return counts.select(F.lit(table).alias("table"), "id", "n")
    return dupes(map_nodes, "nodes").unionByName(dupes(map_ways, "ways"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of the eight NOT NULL columns, one row each, zero included."""
    frames = []
    for table in dict.fromkeys(t for t, _ in NOT_NULL_COLUMNS):
        cols = [c for t, c in NOT_NULL_COLUMNS if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(c).cast("bigint").alias("n"))
            for c in cols
        ])).alias("r"))
        frames.append(stacked.select("r.*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child values without a parent row: (constraint, id, n).

    Each child side is first reduced to (value, count) by a partial aggregate,
    then anti-joined with the parent keys, so the join moves distinct values
    only. AQE splits a skewed value if one remains.
    """
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        values = (
            tables[child].filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        )
        parents = tables[parent].select(F.col(pcol).alias("id"))
        orphans = values.join(parents, "id", "left_anti")
        frames.append(orphans.select(F.lit(f"{child}.{col}").alias("constraint"), "id", "n"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def assert_unique_ids(df: DataFrame, table: str) -> None:
    """Raise when ``id`` repeats in ``df`` (checked with one aggregate)."""
    dup = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"primary key violation in {table}: id {dup[0]['id']} occurs {dup[0]['n']} times")
