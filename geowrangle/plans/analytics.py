"""The exploratory queries over the published element tables.

Counts, top-k rankings and the cafe/restaurant questions. Grouped counts run as
partial aggregation before the shuffle, so a key holding a third of all rows
collapses to one row per task before it moves. Top-k rankings plan as
``TakeOrderedAndProject``: each task keeps only its k best rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.plans.elements import WITH_TABLES as _W
from geowrangle.plans.elements import (
    load_current_nodes,
    load_current_ways,
    shape_node_tags,
    tags_about,
)
from geowrangle.operators import elements as el
from geowrangle.operators.tags import clean_tags, explode_tags
from geowrangle.plans.tables import element_tables
from geowrangle.session import cut_lineage, scratch_path
from geowrangle.sources.publish import current_version, publish, read_published
from geowrangle.sources.tables import read_name_fixes, read_table

# Sizes of the fixed rankings.
TOP_CONTRIBUTORS = 10
TOP_TAG_KEYS = 10
TOP_AMENITIES = 10
TOP_NAMES = 20
TOP_POSTAL_CODES = 20
TOP_MAXSPEEDS = 20


def _one(n: Column, name: str = "n") -> Column:
    return n.cast("bigint").alias(name)


def ranked_counts(df: DataFrame, column: str, k: int | None = None) -> DataFrame:
    """Rows per exact value of ``column``: n descending, then value ascending, nulls last.

    With ``k`` only the first k rows are kept; ties at the cut are broken the
    same way, so the result is deterministic.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.orderBy(F.col("n").desc(), F.col(column).asc_nulls_last())
    return ordered.limit(k) if k is not None else ordered


def top_tag_values(tags: DataFrame, key: str, k: int | None) -> DataFrame:
    """Most frequent ``value`` of cleaned tags with exactly this ``key``."""
    return ranked_counts(tags.filter(F.col("key") == key).select("value"), "value", k)


def _elements(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Node and way rows together with a ``kind`` column and the given columns."""
    nodes = el.shape_nodes(load_current_nodes(spark, data_dir, ())).select(F.lit("node").alias("kind"), *columns)
    ways = el.shape_ways(load_current_ways(spark, data_dir, ())).select(F.lit("way").alias("kind"), *columns)
    return nodes.unionByName(ways)


def count_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the nodes table (distinct node ids)."""
    return read_table(spark, data_dir, "map_nodes").agg(_one(F.count_distinct("id")))


def count_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the ways table (distinct way ids)."""
    return read_table(spark, data_dir, "map_ways").agg(_one(F.count_distinct("id")))


def _distinct_uids(uid: Column) -> Column:
    # A null uid (anonymous edit) counts as one further value when present.
    return F.count_distinct(uid) + F.coalesce(F.max(F.when(uid.isNull(), 1).otherwise(0)), F.lit(0))


def count_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct editor ids over nodes and ways together."""
    return _elements(spark, data_dir, ["uid"]).agg(_one(_distinct_uids(F.col("uid"))))


def approx_unique_users(spark: SparkSession, data_dir: str, lg_k: int = 17) -> DataFrame:
    """Approximate distinct editor ids, for very large inputs.

    A DataSketches HLL sketch per task (``hll_sketch_agg``) is merged after the
    shuffle; each sketch has a fixed size (2^lg_k registers), so memory does not
    grow with the data. lg_k 17 gives a relative standard error near 0.3 %.
    """
    uid = F.col("uid")
    sketch = F.hll_sketch_agg(uid, lg_k)
    has_null = F.max(F.when(uid.isNull(), 1).otherwise(0))
    agg = _elements(spark, data_dir, ["uid"]).agg(sketch.alias("s"), has_null.alias("z"))
    return agg.select((F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)) + F.coalesce("z", F.lit(0))).cast("double").alias("approx_n"))


def count_node_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the cleaned nodes_tags table."""
    return shape_node_tags(spark, data_dir).agg(_one(F.count(F.lit(1))))


def count_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node and way elements together."""
    return count_nodes(spark, data_dir).union(count_ways(spark, data_dir)).agg(_one(F.sum("n")))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, ways, unique users and node tags as labelled counts."""
    parts = [
        ("nodes", count_nodes), ("ways", count_ways),
        ("unique_users", count_unique_users), ("node_tags", count_node_tags),
    ]
    frames = [fn(spark, data_dir).select(F.lit(name).alias("metric"), "n") for name, fn in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def top_contributors(spark: SparkSession, data_dir: str, k: int = TOP_CONTRIBUTORS) -> DataFrame:
    """User names with the most node and way elements (by name, not uid)."""
    return ranked_counts(_elements(spark, data_dir, ["user"]), "user", k)


def contributor_chart_series(spark: SparkSession, data_dir: str, k: int = TOP_CONTRIBUTORS) -> DataFrame:
    """Top contributors with the 0-based bar position of each.

    The position is computed over the k already-ranked rows (a tiny, bounded
    input), never over the elements.
    """
    top = top_contributors(spark, data_dir, k)
    ranked = top.groupBy().agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), F.col("user").isNull().alias("null_user"), "user", "n"))).alias("rows")
    )
    return ranked.select(F.posexplode("rows").alias("y_pos", "r")).select(
        F.col("y_pos").cast("int").alias("y_pos"), F.col("r.user").alias("user"), F.col("r.n").alias("n")
    )


def top_tag_keys(spark: SparkSession, data_dir: str, k: int = TOP_TAG_KEYS) -> DataFrame:
    """Most frequent cleaned node tag keys."""
    return ranked_counts(shape_node_tags(spark, data_dir).select("key"), "key", k)


def approx_top_tag_keys(spark: SparkSession, data_dir: str, k: int = TOP_TAG_KEYS, tracked: int = 16384) -> DataFrame:
    """Approximate most frequent node tag keys with estimated counts.

    Uses a mergeable frequent-items sketch per task (``approx_top_k``), so the
    shuffle moves one fixed-size sketch per task. With ``tracked`` items the
    count error stays near 3.5/tracked of all rows, well inside 0.1 %.
    """
    tags = shape_node_tags(spark, data_dir).select("key")
    top = tags.agg(F.expr(f"approx_top_k(key, {int(k)}, {int(tracked)})").alias("top"))
    rows = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("key"), F.col("t.count").cast("double").alias("approx_n")
    )
    return rows.orderBy(F.col("approx_n").desc(), F.col("key").asc_nulls_last())


def top_amenities(spark: SparkSession, data_dir: str, k: int = TOP_AMENITIES) -> DataFrame:
    """Most frequent amenity values on nodes."""
    return top_tag_values(tags_about(spark, data_dir, "node", ["amenity"]), "amenity", k)


def top_names(spark: SparkSession, data_dir: str, k: int = TOP_NAMES) -> DataFrame:
    """Most frequent node names."""
    return top_tag_values(tags_about(spark, data_dir, "node", ["name"]), "name", k)


def top_postal_codes(spark: SparkSession, data_dir: str, k: int = TOP_POSTAL_CODES) -> DataFrame:
    """Most frequent postal_code values on ways (addr:postcode is not counted)."""
    return top_tag_values(tags_about(spark, data_dir, "way", ["postal_code"]), "postal_code", k)


def opening_hours_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every node opening-hours value, no limit."""
    return top_tag_values(tags_about(spark, data_dir, "node", ["opening_hours"]), "opening_hours", None)


def top_maxspeeds(spark: SparkSession, data_dir: str, k: int = TOP_MAXSPEEDS) -> DataFrame:
    """Most frequent maxspeed values on nodes, as text."""
    return top_tag_values(tags_about(spark, data_dir, "node", ["maxspeed"]), "maxspeed", k)


def _category_nodes(tags: DataFrame, category: str, keys: list[str]) -> DataFrame:
    """Per node with a tag value ``category``: how many such tags, and the values of each key.

    One grouping by id; a node's values are bounded by the tags of its own row.
    """
    is_member = F.col("value") == category
    return tags.filter(is_member | F.col("key").isin(keys)).groupBy("id").agg(
        F.count_if(is_member).alias("members"),
        *[F.collect_list(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in keys],
    ).filter(F.col("members") > 0)


def category_opening_hours(tags: DataFrame, category: str) -> DataFrame:
    """Distinct (opening_hours, name) pairs of nodes with a tag value ``category``."""
    nodes = _category_nodes(tags, category, ["opening_hours", "name"])
    hours = nodes.select(F.explode(F.array_distinct("opening_hours")).alias("opening_hours"), "name")
    return hours.select("opening_hours", F.explode(F.array_distinct("name")).alias("name")).distinct()


def category_wheelchair(tags: DataFrame, category: str) -> DataFrame:
    """Pairs (category row, wheelchair row) of one node, counted per wheelchair value.

    A wheelchair row stands in as many pairs as its node has category rows, so
    the pairs are summed, never listed.
    """
    nodes = _category_nodes(tags, category, ["wheelchair"])
    return nodes.select("members", F.explode("wheelchair").alias("wheelchair")).groupBy("wheelchair").agg(
        F.sum("members").alias("n"))


def cafe_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct opening hours and name pairs of cafe nodes."""
    return category_opening_hours(tags_about(spark, data_dir, "node", ["opening_hours", "name"], "cafe"), "cafe")


def cafe_wheelchair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wheelchair values of cafes, counted over matching tag pairs."""
    return category_wheelchair(tags_about(spark, data_dir, "node", ["wheelchair"], "cafe"), "cafe")


def restaurant_wheelchair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wheelchair values of restaurants, counted over matching tag pairs."""
    return category_wheelchair(tags_about(spark, data_dir, "node", ["wheelchair"], "restaurant"), "restaurant")


def answers_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The fifteen exploratory questions answered from the five element tables.

    Returns (query, label, name, n): ``label`` is the user, key, value or opening
    hours counted, null for plain counts; ``name`` is set for cafe_opening_hours
    only, which has no ``n``.
    """
    nodes, ways, node_tags = tables["nodes"], tables["ways"], tables["nodes_tags"]
    editors = nodes.select("uid", "user").unionByName(ways.select("uid", "user"))
    rows = F.count(F.lit(1))
    counts = {
        "count_nodes": nodes.agg(_one(rows)),
        "count_ways": ways.agg(_one(rows)),
        "count_unique_users": editors.agg(_one(_distinct_uids(F.col("uid")))),
        "count_node_tags": node_tags.agg(_one(rows)),
        "count_contributions": editors.agg(_one(rows)),
    }
    labelled = {
        "top_contributors": ranked_counts(editors, "user", TOP_CONTRIBUTORS),
        "top_tag_keys": ranked_counts(node_tags, "key", TOP_TAG_KEYS),
        "top_amenities": top_tag_values(node_tags, "amenity", TOP_AMENITIES),
        "top_names": top_tag_values(node_tags, "name", TOP_NAMES),
        "top_postal_codes": top_tag_values(tables["ways_tags"], "postal_code", TOP_POSTAL_CODES),
        "opening_hours_counts": top_tag_values(node_tags, "opening_hours", None),
        "top_maxspeeds": top_tag_values(node_tags, "maxspeed", TOP_MAXSPEEDS),
        "cafe_wheelchair": category_wheelchair(node_tags, "cafe"),
        "restaurant_wheelchair": category_wheelchair(node_tags, "restaurant"),
    }
    none = F.lit(None).cast("string")
    out = category_opening_hours(node_tags, "cafe").select(
        F.lit("cafe_opening_hours").alias("query"), F.col("opening_hours").alias("label"), "name", F.lit(None).cast("bigint").alias("n"))
    for query, df in counts.items():
        out = out.union(df.select(F.lit(query), none, none, "n"))
    for query, df in labelled.items():
        out = out.union(df.select(F.lit(query), df.columns[0], none, "n"))
    return out


def report_from_published_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Answer the exploratory questions from the tables published under ``target``.

    Publishes the tables of ``data_dir`` first where nothing is published yet.
    """
    target = target or scratch_path(spark, "published")
    if current_version(spark, target) is None:
        publish(spark, element_tables(spark, data_dir), target)
    return answers_from_tables(read_published(spark, target))


#: Lines of the overview, and the question that each repeats.
OVERVIEW = {"count_nodes": "nodes", "count_ways": "ways", "count_unique_users": "unique_users", "count_node_tags": "node_tags"}


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen exploratory answers and the overview as one table, straight from raw elements.

    Columns as in :func:`answers_from_tables`; the overview's rows are labelled by metric.
    Current elements and their cleaned tags are found once and written, as nearly every question reads them.
    """
    nodes, ways = (cut_lineage(load(spark, data_dir).select("id", "uid", "user", "tags")) for load in (load_current_nodes, load_current_ways))
    fixes = read_name_fixes(spark, data_dir)
    answers = answers_from_tables({
        "nodes": nodes, "ways": ways,
        "nodes_tags": cut_lineage(clean_tags(explode_tags(nodes), fixes).select("id", "key", "value")),
        "ways_tags": clean_tags(explode_tags(ways), fixes),
    })
    metric = F.create_map(*[F.lit(x) for pair in OVERVIEW.items() for x in pair])[F.col("query")]
    again = F.struct(F.lit("dataset_overview").alias("query"), metric.alias("label"), "name", "n")
    row = F.struct("query", "label", "name", "n")
    return answers.select(F.explode(F.when(metric.isNull(), F.array(row)).otherwise(F.array(row, again))).alias("row")).select("row.*")


# --- the same results as DuckDB SQL (shared parts in geowrangle.plans.elements) ---

_ELEMENTS = """(SELECT id, "user", uid FROM shaped_nodes UNION ALL
  SELECT id, "user", uid FROM current_ways)"""


def _ranked_sql(source: str, column: str, k: int | None) -> str:
    limit = f" LIMIT {k}" if k is not None else ""
    return (_W + f"SELECT {column}, count(*) AS n FROM {source} GROUP BY {column} "
            f"ORDER BY n DESC, {column} ASC NULLS LAST{limit}")


def _tag_ranked_sql(kind: str, key: str, k: int | None) -> str:
    return _ranked_sql(f"(SELECT value FROM cleaned_tags WHERE kind = '{kind}' AND key = '{key}')", "value", k)


COUNT_NODES_SQL = _W + "SELECT count(*) AS n FROM current_nodes"
COUNT_WAYS_SQL = _W + "SELECT count(*) AS n FROM current_ways"
COUNT_UNIQUE_USERS_SQL = _W + f"SELECT count(DISTINCT uid) + max(CASE WHEN uid IS NULL THEN 1 ELSE 0 END) AS n FROM {_ELEMENTS}"
COUNT_NODE_TAGS_SQL = _W + "SELECT count(*) AS n FROM cleaned_tags WHERE kind = 'node'"
COUNT_CONTRIBUTIONS_SQL = _W + f"SELECT count(*) AS n FROM {_ELEMENTS}"
DATASET_OVERVIEW_SQL = _W + f"""SELECT 'nodes' AS metric, (SELECT count(*) FROM current_nodes) AS n
  UNION ALL SELECT 'ways', (SELECT count(*) FROM current_ways)
  UNION ALL SELECT 'unique_users', (SELECT count(DISTINCT uid) + max(CASE WHEN uid IS NULL THEN 1 ELSE 0 END) FROM {_ELEMENTS})
  UNION ALL SELECT 'node_tags', (SELECT count(*) FROM cleaned_tags WHERE kind = 'node')"""
TOP_CONTRIBUTORS_SQL = _ranked_sql(_ELEMENTS, '"user"', TOP_CONTRIBUTORS)
CONTRIBUTOR_CHART_SERIES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, \"user\" ASC NULLS LAST) - 1 AS INTEGER) AS y_pos, \"user\", n "
    f"FROM ({TOP_CONTRIBUTORS_SQL})"
)
TOP_TAG_KEYS_SQL = _ranked_sql("(SELECT key FROM cleaned_tags WHERE kind = 'node')", "key", TOP_TAG_KEYS)
TOP_AMENITIES_SQL = _tag_ranked_sql("node", "amenity", TOP_AMENITIES)
TOP_NAMES_SQL = _tag_ranked_sql("node", "name", TOP_NAMES)
TOP_POSTAL_CODES_SQL = _tag_ranked_sql("way", "postal_code", TOP_POSTAL_CODES)
OPENING_HOURS_COUNTS_SQL = _tag_ranked_sql("node", "opening_hours", None)
TOP_MAXSPEEDS_SQL = _tag_ranked_sql("node", "maxspeed", TOP_MAXSPEEDS)
CAFE_OPENING_HOURS_SQL = _W + """SELECT DISTINCT h.value AS opening_hours, nm.value AS name
  FROM cleaned_tags c JOIN cleaned_tags nm ON c.id = nm.id JOIN cleaned_tags h ON c.id = h.id
  WHERE c.kind = 'node' AND nm.kind = 'node' AND h.kind = 'node'
    AND c.value = 'cafe' AND nm.key = 'name' AND h.key = 'opening_hours'"""
_WHEELCHAIR_SQL = _W + """SELECT b.value AS wheelchair, count(*) AS n
  FROM cleaned_tags a JOIN cleaned_tags b ON a.id = b.id
  WHERE a.kind = 'node' AND b.kind = 'node' AND a.value = '{0}' AND b.key = 'wheelchair'
  GROUP BY b.value"""
CAFE_WHEELCHAIR_SQL = _WHEELCHAIR_SQL.replace("{0}", "cafe")
RESTAURANT_WHEELCHAIR_SQL = _WHEELCHAIR_SQL.replace("{0}", "restaurant")
REPORT_FROM_PUBLISHED_TABLES_SQL = " UNION ALL ".join(
    [f"SELECT '{q}' AS query, NULL::VARCHAR AS label, NULL::VARCHAR AS name, n FROM ({sql})" for q, sql in [
        ("count_nodes", COUNT_NODES_SQL), ("count_ways", COUNT_WAYS_SQL), ("count_unique_users", COUNT_UNIQUE_USERS_SQL),
        ("count_node_tags", COUNT_NODE_TAGS_SQL), ("count_contributions", COUNT_CONTRIBUTIONS_SQL)]]
    + [f"SELECT '{q}', \"{label}\", NULL, n FROM ({sql})" for q, label, sql in [
        ("top_contributors", "user", TOP_CONTRIBUTORS_SQL), ("top_tag_keys", "key", TOP_TAG_KEYS_SQL),
        ("top_amenities", "value", TOP_AMENITIES_SQL), ("top_names", "value", TOP_NAMES_SQL),
        ("top_postal_codes", "value", TOP_POSTAL_CODES_SQL), ("opening_hours_counts", "value", OPENING_HOURS_COUNTS_SQL),
        ("top_maxspeeds", "value", TOP_MAXSPEEDS_SQL), ("cafe_wheelchair", "wheelchair", CAFE_WHEELCHAIR_SQL),
        ("restaurant_wheelchair", "wheelchair", RESTAURANT_WHEELCHAIR_SQL)]]
    + [f"SELECT 'cafe_opening_hours', opening_hours, name, NULL FROM ({CAFE_OPENING_HOURS_SQL})"]
)
ANALYSIS_REPORT_SQL = f"""{REPORT_FROM_PUBLISHED_TABLES_SQL}
  UNION ALL SELECT 'dataset_overview', metric, NULL, n FROM ({DATASET_OVERVIEW_SQL})"""
