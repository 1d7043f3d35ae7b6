"""Validation and integrity jobs over the raw and the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.operators import quality as q
from geowrangle.plans import elements as _e
from geowrangle.plans.tables import element_tables
from geowrangle.session import scratch_path
from geowrangle.sources.tables import read_table


def validate_records(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Missing and mistyped fields of all raw node and way rows."""
    return q.validate_records(read_table(spark, data_dir, "map_nodes"), read_table(spark, data_dir, "map_ways"), strict)


def _write_split_nodes(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    """Write raw node rows to ``quarantine`` and ``nodes`` below the folder that is returned."""
    raw = read_table(spark, data_dir, "map_nodes")
    out = (out_dir or scratch_path(spark, "node-quarantine")).rstrip("/")
    q.quarantine_nodes(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    q.valid_nodes(raw).write.mode("overwrite").parquet(f"{out}/nodes")
    return out


def quarantine_invalid_nodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set raw node rows that fail validation aside in ``out_dir/quarantine``, with their reasons, and the others in ``out_dir/nodes``.

    Returns the quarantine.
    """
    return spark.read.parquet(f"{_write_split_nodes(spark, data_dir, out_dir)}/quarantine")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node and way ids repeated across raw rows."""
    return q.check_primary_keys(read_table(spark, data_dir, "map_nodes"), read_table(spark, data_dir, "map_ways"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the declared NOT NULL columns of the element tables."""
    return q.check_not_null(element_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan references of the element tables."""
    return q.check_foreign_keys(element_tables(spark, data_dir))


def split_invalid_nodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``out_dir/quarantine`` (failing raw node rows with reasons) and
    ``out_dir/nodes`` (every other raw node row, ready to load).

    Both come from one narrow pass each over the raw rows; together they hold
    every row exactly once. Returns (table, rows).
    """
    out = _write_split_nodes(spark, data_dir, out_dir)
    counts = [spark.read.parquet(f"{out}/{t}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
              for t in ("quarantine", "nodes")]
    return counts[0].unionByName(counts[1])


# --- the same results as DuckDB SQL (shared parts in geowrangle.plans.elements) ---



_NODE_FIELDS = ["id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp"]
_WAY_FIELDS = ["id", "user", "uid", "version", "changeset", "timestamp"]


def _q(c: str) -> str:
    return f'"{c}"'


_VIOLATION_ROWS = " UNION ALL ".join(
    [f"SELECT 'nodes' AS tbl, id, '{f}' AS field, 'missing' AS error FROM map_nodes WHERE {_q(f)} IS NULL" for f in _NODE_FIELDS]
    + [f"SELECT 'nodes', id, '{f}', 'bad_type' FROM map_nodes WHERE {f} IS NOT NULL AND ({_e._DECIMAL.format(f)}) IS NULL"
       for f in ["lat", "lon"]]
    + [f"SELECT 'ways', id, '{f}', 'missing' FROM map_ways WHERE {_q(f)} IS NULL" for f in _WAY_FIELDS]
    + [f"SELECT '{t}s_tags', id, '{c}', 'missing' FROM (SELECT id, unnest(tags) AS t FROM map_{t}s) WHERE t.{c} IS NULL"
       for t in ["node", "way"] for c in ["k", "v"]]
    + ["SELECT 'ways_nodes', id, 'node_id', 'missing' FROM (SELECT id, unnest(refs) AS r FROM map_ways) WHERE r IS NULL"]
)
VALIDATE_RECORDS_SQL = f'SELECT tbl AS "table", id, field, error, count(*) AS n FROM ({_VIOLATION_ROWS}) GROUP BY ALL'

_REASONS = ", ".join(
    [f"CASE WHEN {_q(f)} IS NULL THEN '{f}:missing' END" for f in _NODE_FIELDS]
    + [f"CASE WHEN {f} IS NOT NULL AND ({_e._DECIMAL.format(f)}) IS NULL THEN '{f}:bad_type' END" for f in ["lat", "lon"]]
)
QUARANTINE_INVALID_NODES_SQL = f"""SELECT id, lat, lon, reasons FROM (
  SELECT id, lat, lon, list_sort(list_distinct(list_filter([{_REASONS}], lambda x: x IS NOT NULL))) AS reasons FROM map_nodes)
  WHERE len(reasons) > 0"""

CHECK_PRIMARY_KEYS_SQL = """SELECT 'nodes' AS "table", id, count(*) AS n FROM map_nodes GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'ways', id, count(*) FROM map_ways GROUP BY id HAVING count(*) > 1"""

ELEMENT_TABLES_CTES = _e.TABLES_CTES + """,
t_nodes AS (SELECT * FROM shaped_nodes),
t_nodes_tags AS (SELECT id, key, value, type FROM cleaned_tags WHERE kind = 'node'),
t_ways AS (SELECT id, "user", uid, version, changeset, timestamp FROM current_ways),
t_ways_tags AS (SELECT id, key, value, type FROM cleaned_tags WHERE kind = 'way'),
t_ways_nodes AS (SELECT id, refs[i] AS node_id, CAST(i - 1 AS INTEGER) AS position
  FROM (SELECT id, refs, unnest(range(1, len(refs) + 1)) AS i FROM current_ways WHERE refs IS NOT NULL))
"""
CHECK_NOT_NULL_SQL = "WITH " + ELEMENT_TABLES_CTES + " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", count(*) FILTER (WHERE {_q(c)} IS NULL) AS n FROM t_{t}"""
    for t, c in [("nodes", "id"), ("ways", "id"), ("ways_tags", "id"), ("ways_tags", "key"), ("ways_tags", "value"),
                 ("ways_nodes", "id"), ("ways_nodes", "node_id"), ("ways_nodes", "position")]
)
CHECK_FOREIGN_KEYS_SQL = "WITH " + ELEMENT_TABLES_CTES + " UNION ALL ".join(
    f"""SELECT '{child}.{col}' AS "constraint", c.{col} AS id, count(*) AS n FROM t_{child} c
  WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT id FROM t_{parent} WHERE id IS NOT NULL) GROUP BY c.{col}"""
    for child, col, parent in [("nodes_tags", "id", "nodes"), ("ways_tags", "id", "ways"),
                               ("ways_nodes", "id", "ways"), ("ways_nodes", "node_id", "nodes")]
)
SPLIT_INVALID_NODES_SQL = f"""SELECT 'quarantine' AS "table", count(*) AS rows FROM ({QUARANTINE_INVALID_NODES_SQL})
  UNION ALL SELECT 'nodes', (SELECT count(*) FROM map_nodes) - (SELECT count(*) FROM ({QUARANTINE_INVALID_NODES_SQL}))"""
