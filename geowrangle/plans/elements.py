"""Element resolution, shaping and the individual tag rules as jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.functions.cleaning import (
    normalize_opening_hours as hours_rule,
    normalize_phone,
    normalize_phone_literal,
    split_key,
)
from geowrangle.operators import elements as el
from geowrangle.operators import tags as tg
from geowrangle.sources.tables import read_name_fixes, read_table


def load_current_nodes(spark: SparkSession, data_dir: str, lists: tuple[str, ...] = ("tags",)) -> DataFrame:
    return el.current_nodes(read_table(spark, data_dir, "map_nodes"), lists)


def load_current_ways(spark: SparkSession, data_dir: str, lists: tuple[str, ...] = ("refs", "tags")) -> DataFrame:
    return el.current_ways(read_table(spark, data_dir, "map_ways"), lists)


def element_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags with non-null k and v of current nodes and ways: kind, id, k, v."""
    nodes = tg.explode_tags(load_current_nodes(spark, data_dir), "node")
    ways = tg.explode_tags(load_current_ways(spark, data_dir), "way")
    return nodes.unionByName(ways)


def cleaned_node_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate node tags through the cleaning chain (kind, id, k, v, rule, value, type, key)."""
    tags = tg.explode_tags(load_current_nodes(spark, data_dir), "node")
    return tg.clean_tags(tags, read_name_fixes(spark, data_dir))


def cleaned_way_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    tags = tg.explode_tags(load_current_ways(spark, data_dir), "way")
    return tg.clean_tags(tags, read_name_fixes(spark, data_dir))


def tags_about(spark: SparkSession, data_dir: str, kind: str, keys: list[str], value: str | None = None) -> DataFrame:
    """Rows of the cleaned tags table of nodes or ways that have one of the ``keys`` or the ``value``: id, key, value, type.

    Other tags are dropped as they are read, so that an element takes little more
    than its ranking fields through the shuffle.
    """
    raw, fixes = read_table(spark, data_dir, f"map_{kind}s"), read_name_fixes(spark, data_dir)
    if value is not None:  # names that cleaning turns into the value count as well
        raw = raw.withColumn("_names", fixes.filter(F.col("new_value") == value).agg(F.collect_set("old_value")).scalar())

    def wanted(tag: Column) -> Column:
        about = split_key(tag["k"])[1].isin(keys)
        return about if value is None else about | (tag["v"] == value) | F.array_contains("_names", tag["v"])

    current = {"node": el.current_nodes, "way": el.current_ways}[kind](raw, wanted=wanted)
    rows = tg.clean_tags(tg.explode_tags(current), fixes).select("id", "key", "value", "type")
    return rows.filter(F.col("key").isin(keys) | (F.col("value") == value) if value is not None else F.col("key").isin(keys))


# --- queries -----------------------------------------------------------------

def current_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per node id, all raw columns unchanged."""
    return load_current_nodes(spark, data_dir)


def current_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per way id, all raw columns unchanged."""
    return load_current_ways(spark, data_dir)


def shape_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed eight-column nodes table."""
    return el.shape_nodes(load_current_nodes(spark, data_dir, ()))


def shape_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-column ways table."""
    return el.shape_ways(load_current_ways(spark, data_dir, ()))


def shape_way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Way references with 0-based positions."""
    return el.shape_way_nodes(load_current_ways(spark, data_dir, ("refs",)))


def shape_way_nodes_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Way references numbered 0 for the first and 1 for every later one."""
    return el.shape_way_nodes(load_current_ways(spark, data_dir, ("refs",)), literal_positions=True)


def shape_node_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned nodes_tags table: id, key, value, type."""
    return cleaned_node_tags(spark, data_dir).select("id", "key", "value", "type")


def shape_way_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ways_tags table: id, key, value, type."""
    return cleaned_way_tags(spark, data_dir).select("id", "key", "value", "type")


def clean_tags_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node tags cleaned exactly as the original chain did, for parity checks."""
    tags = tg.explode_tags(load_current_nodes(spark, data_dir), "node")
    return tg.clean_tags_literal(tags, read_name_fixes(spark, data_dir, with_position=True))


def drop_problem_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tags whose value has no problem character: kind, id, k, v."""
    return tg.drop_problem_values(element_tags(spark, data_dir))


def canonicalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag with ``value`` replaced by its canonical name where mapped."""
    return tg.canonicalize_names(element_tags(spark, data_dir), read_name_fixes(spark, data_dir)).select(
        "kind", "id", "k", "v", "value"
    )


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone and fax tags with their normalised national format."""
    tags = element_tags(spark, data_dir).filter(F.col("k").isin(*tg.PHONE_KEYS))
    return tags.select("kind", "id", "k", "v", normalize_phone("v").alias("value"))


def normalize_phones_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone and fax tags rewritten by the original digit-slicing rule."""
    tags = element_tags(spark, data_dir).filter(F.col("k").isin(*tg.PHONE_KEYS))
    return tags.select("kind", "id", "k", "v", normalize_phone_literal("v").alias("value"))


def normalize_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening-hours tags with round-the-clock spellings written as 24/7."""
    tags = element_tags(spark, data_dir).filter(F.col("k") == tg.HOURS_KEY)
    return tags.select("kind", "id", "v", hours_rule("v").alias("value"))


def split_tag_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag key split at its first colon into type and key."""
    tags = element_tags(spark, data_dir)
    tag_type, key = split_key("k")
    return tags.select("kind", "id", "k", tag_type.alias("type"), key.alias("key"))


# --- the same results as DuckDB SQL ---
# DuckDB statements over the raw tables registered as views under their names.
# They state the same results independently of the DataFrame code; tests
# compare the two. Shared parts are common table expressions.

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_VERSION_NUMBER = (
    "coalesce(CASE WHEN regexp_matches(" + _TRIM.format("version") + ", '^[0-9]+$') "
    "THEN try_cast(" + _TRIM.format("version") + " AS BIGINT) END, 0)"
)
CURRENT_NODES_CTE = f"""current_nodes AS (
  SELECT id, lat, lon, "user", uid, version, changeset, timestamp, tags FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_VERSION_NUMBER} DESC,
      timestamp DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, "user" DESC NULLS LAST,
      uid DESC NULLS LAST, changeset DESC NULLS LAST, version DESC NULLS LAST, tags DESC NULLS LAST) AS _rank
    FROM map_nodes) WHERE _rank = 1)"""
CURRENT_WAYS_CTE = f"""current_ways AS (
  SELECT id, "user", uid, version, changeset, timestamp, refs, tags FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_VERSION_NUMBER} DESC,
      timestamp DESC NULLS LAST, "user" DESC NULLS LAST, uid DESC NULLS LAST, changeset DESC NULLS LAST,
      version DESC NULLS LAST, refs DESC NULLS LAST, tags DESC NULLS LAST) AS _rank
    FROM map_ways) WHERE _rank = 1)"""
_DECIMAL = ("CASE WHEN regexp_matches(" + _TRIM.format("{0}") + ", '^-?[0-9]+(\\.[0-9]+)?$') "
            "THEN try_cast(" + _TRIM.format("{0}") + " AS DOUBLE) END")
_VERSION_INT = ("CASE WHEN regexp_matches(" + _TRIM.format("version") + ", '^[0-9]+$') "
                "THEN try_cast(" + _TRIM.format("version") + " AS INTEGER) END")
SHAPED_NODES_CTE = f"""shaped_nodes AS (
  SELECT id, {_DECIMAL.format('lat')} AS lat, {_DECIMAL.format('lon')} AS lon, "user", uid,
         {_VERSION_INT} AS version, changeset, timestamp FROM current_nodes)"""
_RAW_TAGS = """SELECT '{kind}' AS kind, id, t.k AS k, t.v AS v
  FROM (SELECT id, unnest(tags) AS t FROM {table})"""
ELEMENT_TAGS_CTE = f"""element_tags AS (
  SELECT * FROM ({_RAW_TAGS.format(kind='node', table='current_nodes')}
  UNION ALL {_RAW_TAGS.format(kind='way', table='current_ways')}) WHERE k IS NOT NULL AND v IS NOT NULL)"""
_DIGITS = "regexp_replace({0}, '[^0-9]', '', 'g')"
_REST = "regexp_extract(" + _DIGITS + ", '^(?:00490|0049|490|49|0)([1-9][0-9]{{3,}})$', 1)"
PHONE_SQL = (
    "CASE WHEN regexp_matches({0}, '^[0-9 +\\-/()]*[0-9][0-9 +\\-/()]*$') AND " + _REST + " <> '' "
    "THEN '(+49) ' || substr(" + _REST + ", 1, 3) || ' ' || substr(" + _REST + ", 4) ELSE {0} END"
)
PHONE_LITERAL_SQL = (
    "CASE WHEN " + _DIGITS + " = '' THEN NULL "
    "WHEN starts_with(" + _DIGITS + ", '0') THEN '(+49) ' || substr(" + _DIGITS + ", 2, 3) || ' ' || substr(" + _DIGITS + ", 7) "
    "ELSE '(+49) ' || substr(" + _DIGITS + ", 3, 3) || ' ' || substr(" + _DIGITS + ", 6) END"
)
TYPE_SQL = "CASE WHEN instr({0}, ':') > 0 THEN split_part({0}, ':', 1) ELSE 'regular' END"
KEY_SQL = "CASE WHEN instr({0}, ':') > 0 THEN substr({0}, instr({0}, ':') + 1) ELSE {0} END"
PROBLEM_SQL = "regexp_matches({0}, '[=+/&<>;''\"?%#$@,.\\t\\r\\n]')"
CLEANED_TAGS_CTE = f"""cleaned_tags AS (
  SELECT kind, id, k, v,
    CASE WHEN k = 'opening_hours' AND v IN ('0:00-24:00', '00:00-24:00') THEN 'hours'
         WHEN k IN ('phone', 'fax') THEN 'phone' WHEN fix IS NOT NULL THEN 'name' END AS rule,
    CASE WHEN k = 'opening_hours' AND v IN ('0:00-24:00', '00:00-24:00') THEN '24/7'
         WHEN k IN ('phone', 'fax') THEN {PHONE_SQL.format('v')}
         WHEN fix IS NOT NULL THEN fix ELSE v END AS value,
    {TYPE_SQL.format('k')} AS type, {KEY_SQL.format('k')} AS key
  FROM (SELECT e.*, f.fix FROM element_tags e
        LEFT JOIN (SELECT old_value, min(new_value) AS fix FROM name_fixes GROUP BY old_value) f ON e.v = f.old_value)
  WHERE NOT {PROBLEM_SQL.format('k')})"""
TABLES_CTES = ",\n".join([CURRENT_NODES_CTE, CURRENT_WAYS_CTE, SHAPED_NODES_CTE, ELEMENT_TAGS_CTE, CLEANED_TAGS_CTE])
WITH_TABLES = "WITH " + TABLES_CTES + "\n"

CURRENT_NODES_SQL = WITH_TABLES + "SELECT * FROM current_nodes"
CURRENT_WAYS_SQL = WITH_TABLES + "SELECT * FROM current_ways"
SHAPE_NODES_SQL = WITH_TABLES + "SELECT * FROM shaped_nodes"
SHAPE_WAYS_SQL = WITH_TABLES + 'SELECT id, "user", uid, version, changeset, timestamp FROM current_ways'
SHAPE_WAY_NODES_SQL = WITH_TABLES + """SELECT id, refs[i] AS node_id, CAST(i - 1 AS INTEGER) AS position
  FROM (SELECT id, refs, unnest(range(1, len(refs) + 1)) AS i FROM current_ways WHERE refs IS NOT NULL)"""
SHAPE_WAY_NODES_LITERAL_SQL = WITH_TABLES + """SELECT id, refs[i] AS node_id, CAST(least(i - 1, 1) AS INTEGER) AS position
  FROM (SELECT id, refs, unnest(range(1, len(refs) + 1)) AS i FROM current_ways WHERE refs IS NOT NULL)"""
SHAPE_NODE_TAGS_SQL = WITH_TABLES + "SELECT id, key, value, type FROM cleaned_tags WHERE kind = 'node'"
SHAPE_WAY_TAGS_SQL = WITH_TABLES + "SELECT id, key, value, type FROM cleaned_tags WHERE kind = 'way'"
DROP_PROBLEM_TAGS_SQL = WITH_TABLES + f"SELECT kind, id, k, v FROM element_tags WHERE NOT {PROBLEM_SQL.format('v')}"
CANONICALIZE_NAMES_SQL = WITH_TABLES + """SELECT e.kind, e.id, e.k, e.v, coalesce(f.fix, e.v) AS value FROM element_tags e
  LEFT JOIN (SELECT old_value, min(new_value) AS fix FROM name_fixes GROUP BY old_value) f ON e.v = f.old_value"""
NORMALIZE_PHONES_SQL = WITH_TABLES + f"SELECT kind, id, k, v, {PHONE_SQL.format('v')} AS value FROM element_tags WHERE k IN ('phone', 'fax')"
NORMALIZE_PHONES_LITERAL_SQL = WITH_TABLES + f"SELECT kind, id, k, v, {PHONE_LITERAL_SQL.format('v')} AS value FROM element_tags WHERE k IN ('phone', 'fax')"
NORMALIZE_OPENING_HOURS_SQL = WITH_TABLES + """SELECT kind, id, v,
  CASE WHEN v IN ('0:00-24:00', '00:00-24:00') THEN '24/7' ELSE v END AS value FROM element_tags WHERE k = 'opening_hours'"""
SPLIT_TAG_KEYS_SQL = WITH_TABLES + f"SELECT kind, id, k, {TYPE_SQL.format('k')} AS type, {KEY_SQL.format('k')} AS key FROM element_tags"
CLEAN_TAGS_LITERAL_SQL = WITH_TABLES + f"""SELECT id, {KEY_SQL.format('k')} AS key,
  coalesce(CASE WHEN k = 'opening_hours' THEN CASE WHEN v IN ('0:00-24:00', '00:00-24:00') THEN '24/7' END
       WHEN k IN ('phone', 'fax') THEN {PHONE_LITERAL_SQL.format('v')}
       WHEN mapped THEN fix ELSE v END, '') AS value,
  {TYPE_SQL.format('k')} AS type
FROM (SELECT e.*, m.fix, m.old_value IS NOT NULL AS mapped FROM element_tags e
  LEFT JOIN (SELECT a.old_value, CASE WHEN a.old_value = l.old_value THEN l.new_value END AS fix
             FROM (SELECT DISTINCT old_value FROM name_fixes WHERE regexp_matches(old_value, '^[\\x00-\\x7F]*$')) a
             CROSS JOIN (SELECT old_value, new_value FROM (
                           SELECT old_value, new_value, row_number() OVER () AS pos FROM name_fixes)
                         ORDER BY pos DESC LIMIT 1) l) m
  ON e.v = m.old_value
  WHERE e.kind = 'node' AND NOT {PROBLEM_SQL.format('e.v')})"""
