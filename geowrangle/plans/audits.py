"""Audit jobs: what the cleaning rules would touch, read from the raw tags."""

from __future__ import annotations

from unicodedata import normalize

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from geowrangle.operators import audit as au
from geowrangle.operators import tags as tg
from geowrangle.plans import elements as _e
from geowrangle.plans.elements import load_current_nodes, load_current_ways
from geowrangle.sources.tables import read_name_fixes, read_table


def raw_tags(spark: SparkSession, data_dir: str, relations: bool = True) -> DataFrame:
    """Raw tags of current nodes, current ways and relations: kind, id, k, v (nulls kept)."""
    parts = [
        tg.explode_tags(load_current_nodes(spark, data_dir), "node", keep_null=True),
        tg.explode_tags(load_current_ways(spark, data_dir), "way", keep_null=True),
    ]
    if relations:
        parts.append(tg.explode_tags(read_table(spark, data_dir, "map_relations"), "relation", keep_null=True))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_raw_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four audits from one pass, each row labelled by its audit."""
    return au.audit_rows(raw_tags(spark, data_dir), read_name_fixes(spark, data_dir))


def _audit(spark: SparkSession, data_dir: str, name: str, columns: list[str], relations: bool = False) -> DataFrame:
    tags = raw_tags(spark, data_dir, relations)
    if name != "names":
        tags = tags.filter(F.col("kind") == "node")
    rows = au.audit_rows(tags, read_name_fixes(spark, data_dir))
    return rows.filter(F.col("audit") == name).select(*columns)


def audit_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tags of any kind whose value is a name due for replacement."""
    return _audit(spark, data_dir, "names", ["kind", "id", "k", "v", "preview"], relations=True)


def audit_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node phone and fax tags with the original formatting as a preview."""
    return _audit(spark, data_dir, "phones", ["id", "k", "v", "preview"])


def audit_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw node postcode values."""
    return _audit(spark, data_dir, "postcodes", ["v"])


def audit_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node opening-hours tags the cleaning would set to 24/7."""
    return _audit(spark, data_dir, "opening_hours", ["id", "v"])


@F.pandas_udf(StringType())
def _folded_name(names: pd.Series) -> pd.Series:
    """What spellings of one name share: composed characters in lower case, one space between words."""
    return names.map(lambda n: " ".join(normalize("NFC", normalize("NFC", n).lower()).split()))


def suggest_name_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rows for the name mapping: old_value, new_value, and n, the tags that have the old value.

    Names that differ only in case, Unicode composition or white space are
    spellings of one name; the most frequent spelling, or what the mapping
    already makes of it, is proposed for the others.
    """
    names = raw_tags(spark, data_dir, relations=False).filter("k = 'name' and v is not null").groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    spellings = Window.partitionBy("name").orderBy(F.desc("n"), "v")
    ranked = names.withColumn("name", _folded_name("v")).withColumn("main", F.first("v").over(spellings))
    fixes = read_name_fixes(spark, data_dir).groupBy("old_value").agg(F.min("new_value").alias("new_value"))
    others = ranked.filter("v != main").join(fixes, F.col("v") == F.col("old_value"), "left_anti")
    proposed = others.join(fixes, F.col("main") == F.col("old_value"), "left").select(
        F.col("v").alias("old_value"), F.coalesce("new_value", "main").alias("new_value"), "n")
    return proposed.filter("old_value != new_value")


def _cleaned_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    fixes = read_name_fixes(spark, data_dir)
    nodes = tg.clean_tags(tg.explode_tags(load_current_nodes(spark, data_dir), "node"), fixes)
    ways = tg.clean_tags(tg.explode_tags(load_current_ways(spark, data_dir), "way"), fixes)
    return nodes.unionByName(ways)


def _change_log(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    tags = _cleaned_tags(spark, data_dir).filter((F.col("rule") == rule) & (F.col("value") != F.col("v")))
    return tags.select("kind", "id", "k", F.col("v").alias("old"), F.col("value").alias("new"))


def log_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per tag value the name mapping changes during cleaning."""
    return _change_log(spark, data_dir, "name")


def log_phone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per phone or fax value the cleaning rewrites."""
    return _change_log(spark, data_dir, "phone")


def log_hours_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per opening-hours value the cleaning sets to 24/7."""
    return _change_log(spark, data_dir, "hours")


# --- the same results as DuckDB SQL (shared parts in geowrangle.plans.elements) ---

_RAW_TAGS_CTE = _e.TABLES_CTES + f""",
raw_tags AS (
  {_e._RAW_TAGS.format(kind='node', table='current_nodes')}
  UNION ALL {_e._RAW_TAGS.format(kind='way', table='current_ways')}
  UNION ALL {_e._RAW_TAGS.format(kind='relation', table='map_relations')}),
fixes AS (SELECT old_value, min(new_value) AS fix FROM name_fixes GROUP BY old_value)
"""
AUDIT_NAMES_SQL = "WITH " + _RAW_TAGS_CTE + """SELECT r.kind, r.id, r.k, r.v, f.fix AS preview
  FROM raw_tags r JOIN fixes f ON r.v = f.old_value"""
AUDIT_PHONES_SQL = "WITH " + _RAW_TAGS_CTE + f"""SELECT id, k, v, {_e.PHONE_LITERAL_SQL.format('v')} AS preview
  FROM raw_tags WHERE kind = 'node' AND k IN ('phone', 'fax') AND v IS NOT NULL"""
AUDIT_POSTCODES_SQL = "WITH " + _RAW_TAGS_CTE + """SELECT DISTINCT v FROM raw_tags
  WHERE kind = 'node' AND k = 'addr:postcode' AND v IS NOT NULL"""
AUDIT_OPENING_HOURS_SQL = "WITH " + _RAW_TAGS_CTE + """SELECT id, v FROM raw_tags
  WHERE kind = 'node' AND k = 'opening_hours' AND v IN ('0:00-24:00', '00:00-24:00')"""
AUDIT_RAW_TAGS_SQL = "WITH " + _RAW_TAGS_CTE + f"""
SELECT 'names' AS audit, r.kind, r.id, r.k, r.v, f.fix AS preview FROM raw_tags r JOIN fixes f ON r.v = f.old_value
UNION ALL SELECT 'phones', NULL, id, k, v, {_e.PHONE_LITERAL_SQL.format('v')} FROM raw_tags
  WHERE kind = 'node' AND k IN ('phone', 'fax') AND v IS NOT NULL
UNION ALL SELECT DISTINCT 'postcodes', NULL, CAST(NULL AS BIGINT), NULL, v, NULL FROM raw_tags
  WHERE kind = 'node' AND k = 'addr:postcode' AND v IS NOT NULL
UNION ALL SELECT 'opening_hours', NULL, id, NULL, v, NULL FROM raw_tags
  WHERE kind = 'node' AND k = 'opening_hours' AND v IN ('0:00-24:00', '00:00-24:00')"""

_LOG_SQL = _e.WITH_TABLES + """SELECT kind, id, k, v AS old, value AS new FROM cleaned_tags
  WHERE rule = '{0}' AND value <> v"""
LOG_NAME_CHANGES_SQL = _LOG_SQL.replace("{0}", "name")
LOG_PHONE_CHANGES_SQL = _LOG_SQL.replace("{0}", "phone")
LOG_HOURS_CHANGES_SQL = _LOG_SQL.replace("{0}", "hours")
SUGGEST_NAME_FIXES_SQL = _e.WITH_TABLES + r""", spellings AS (
  SELECT v, count(*) AS n, nfc_normalize(lower(nfc_normalize(trim(regexp_replace(v, '\s+', ' ', 'g'))))) AS name
  FROM element_tags WHERE k = 'name' GROUP BY v),
ranked AS (SELECT *, first_value(v) OVER (PARTITION BY name ORDER BY n DESC, v) AS main FROM spellings)
SELECT v AS old_value, coalesce(f.new_value, main) AS new_value, n FROM ranked LEFT JOIN name_fixes f ON main = f.old_value
WHERE v <> main AND v NOT IN (SELECT old_value FROM name_fixes WHERE old_value IS NOT NULL) AND v <> coalesce(f.new_value, main)"""
