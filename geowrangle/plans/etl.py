"""ETL jobs: raw elements or the XML extract to the five element tables.

Each job computes its expensive intermediate once (the current elements or the
parsed extract), checkpoints it in the shared checkpoint folder, and derives
all outputs from the checkpoint: one pass over the input feeds five tables, and
a lost executor re-reads the checkpoint instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.functions.cleaning import parse_decimal, parse_version_int, trim_space
from geowrangle.operators import elements as el
from geowrangle.operators import quality as q
from geowrangle.operators import tags as tg
from geowrangle.operators.sample import DEFAULT_EVERY, sample_every_kth
from geowrangle.plans.quality import ELEMENT_TABLES_CTES as _T
from geowrangle.plans.tables import flat_tables
from geowrangle.schemas import TABLE_ORDER
from geowrangle.session import cut_lineage, scratch_path
from geowrangle.sources import csv as csv_io
from geowrangle.sources import publish as pub
from geowrangle.sources import xml as xml_io
from geowrangle.sources import xml_files
from geowrangle.sources.tables import read_name_fixes, read_table


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table, rows) for written Parquet tables, counted from the files."""
    frames = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
              for t, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_element_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five tables from checkpointed current nodes and ways."""
    nodes = cut_lineage(el.current_nodes(read_table(spark, data_dir, "map_nodes")))
    ways = cut_lineage(el.current_ways(read_table(spark, data_dir, "map_ways")))
    return flat_tables(el.shape_nodes(nodes), nodes, ways, read_name_fixes(spark, data_dir))


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Overwrite each table's Parquet folder; returns table -> path."""
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def elements_to_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five element tables and their integrity reports.

    Tables go to ``out_dir/<table>``; ``validate_records``, ``check_not_null``
    and ``check_foreign_keys`` results go to ``out_dir/reports/<check>``. A
    rerun overwrites. Returns (table, rows) for the five tables.
    """
    out_dir = out_dir or scratch_path(spark, "element-tables")
    tables = build_element_tables(spark, data_dir)
    paths = write_tables({t: tables[t] for t in TABLE_ORDER}, out_dir)
    written = {t: spark.read.parquet(p) for t, p in paths.items()}
    write_tables({
        "validate_records": q.validate_records(read_table(spark, data_dir, "map_nodes"), read_table(spark, data_dir, "map_ways")),
        "check_not_null": q.check_not_null(written),
        "check_foreign_keys": q.check_foreign_keys(written),
    }, f"{out_dir.rstrip('/')}/reports")
    return row_counts(spark, paths)


# --- the XML extract -----------------------------------------------------------

def _as_bigint(c: str):
    return trim_space(F.col(c)).try_cast("bigint")


def extract_tables(parsed: DataFrame, name_fixes: DataFrame) -> dict[str, DataFrame]:
    """Five tables, quarantine and raw-field views from parsed extract rows."""
    records = xml_io.element_records(parsed)
    nodes_raw = records.filter(F.col("kind") == "node")
    ways_raw = records.filter(F.col("kind") == "way")
    node_tags = nodes_raw.select(_as_bigint("id").alias("id"), "tags")
    way_tags = ways_raw.select(_as_bigint("id").alias("id"), "tags")
    return {
        "nodes": nodes_raw.select(
            _as_bigint("id").alias("id"), parse_decimal("lat").alias("lat"), parse_decimal("lon").alias("lon"),
            "user", _as_bigint("uid").alias("uid"), parse_version_int("version").alias("version"),
            _as_bigint("changeset").alias("changeset"), "timestamp",
        ),
        "nodes_tags": tg.clean_tags(tg.explode_tags(node_tags), name_fixes).select("id", "key", "value", "type"),
        "ways": ways_raw.select(
            _as_bigint("id").alias("id"), "user", _as_bigint("uid").alias("uid"), "version",
            _as_bigint("changeset").alias("changeset"), "timestamp",
        ),
        "ways_tags": tg.clean_tags(tg.explode_tags(way_tags), name_fixes).select("id", "key", "value", "type"),
        "ways_nodes": ways_raw.select(_as_bigint("id").alias("id"), F.posexplode("refs").alias("position", "ref")).select(
            "id", trim_space("ref").try_cast("bigint").alias("node_id"), F.col("position").cast("int")
        ),
        "quarantine": parsed.filter(~F.col("well_formed")).select("seq", "file", "xml"),
    }


def extract_violations(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """validate_records over the parsed extract rows (attributes still text)."""
    records = xml_io.element_records(parsed)
    nodes = records.filter(F.col("kind") == "node").withColumn("id", _as_bigint("id"))
    ways = records.filter(F.col("kind") == "way").withColumn("id", _as_bigint("id"))
    ways = ways.withColumn("refs", F.transform("refs", lambda r: r.try_cast("bigint")))
    return q.validate_records(nodes, ways, strict)


def extract_to_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the XML extract, write the five tables, the quarantine and violations.

    Returns (table, rows) for nodes, nodes_tags, ways, ways_tags, ways_nodes
    and quarantine.
    """
    out_dir = out_dir or scratch_path(spark, "extract-tables")
    parsed = cut_lineage(xml_io.parse_elements(read_table(spark, data_dir, "map_extract")))
    tables = extract_tables(parsed, read_name_fixes(spark, data_dir))
    paths = write_tables(tables, out_dir)
    write_tables({"validate_records": extract_violations(parsed)}, f"{out_dir.rstrip('/')}/reports")
    return row_counts(spark, paths)


def xml_file_to_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, validate: str = "off") -> DataFrame:
    """Load the nodes and ways of whole XML files into the five tables below ``out_dir``.

    The files come as ``map_file_blocks``: file, offset and text of consecutive
    blocks. With ``validate`` as "report", missing and mistyped fields are also
    written to ``out_dir/reports/validate_records``; with "strict", the first
    one fails the job before any table is replaced. A rerun overwrites.

    Returns one row for each element: where it stands (file, offset in bytes),
    its kind and attributes, and its cleaned tags and references in order.
    """
    if validate not in ("off", "report", "strict"):
        raise ValueError(f"validate is off, report or strict, not {validate!r}")
    out_dir = (out_dir or scratch_path(spark, "file-tables")).rstrip("/")
    found = xml_files.file_elements(read_table(spark, data_dir, "map_file_blocks")).withColumnRenamed("offset", "seq")
    parsed = cut_lineage(xml_io.parse_elements(found).filter(F.col("kind").isin("node", "way")))
    broken = parsed.filter(~F.col("well_formed")).first()
    if broken is not None:
        raise ValueError(f"the element at byte {broken['seq']} of {broken['file']} is not well-formed")
    if validate == "strict":
        extract_violations(parsed, strict=True).write.format("noop").mode("overwrite").save()
    records = xml_io.element_records(parsed)
    tags = records.select("file", "seq", _as_bigint("id").alias("id"), F.posexplode("tags").alias("at", "t")).select("*", "t.*").drop("t").dropna(subset=["k", "v"])
    cleaned = tg.clean_tags(tags, read_name_fixes(spark, data_dir)).groupBy("file", "seq").agg(
        F.sort_array(F.collect_list(F.struct("at", "key", "value", "type"))).alias("tags"))
    node, number = F.col("kind") == "node", "bigint"
    loaded = records.drop("tags").join(cleaned, ["file", "seq"], "left").select(
        "file", F.col("seq").alias("offset"), "kind", _as_bigint("id").alias("id"), F.when(node, parse_decimal("lat")).alias("lat"),
        F.when(node, parse_decimal("lon")).alias("lon"), "user", _as_bigint("uid").alias("uid"), "version", _as_bigint("changeset").alias("changeset"),
        "timestamp", F.coalesce(F.transform("tags", lambda t: t.dropFields("at")), F.array().cast("array<struct<key:string,value:string,type:string>>")).alias("tags"),
        F.coalesce(F.transform("refs", lambda r: trim_space(r).try_cast(number)), F.array().cast("array<bigint>")).alias("refs"))
    elements = cut_lineage(loaded)
    nodes, ways = elements.filter(node), elements.filter(~node)
    write_tables({
        "nodes": nodes.select(*el.NODE_COLUMNS).withColumn("version", parse_version_int("version")),
        "nodes_tags": nodes.select("id", F.inline("tags")),
        "ways": el.shape_ways(ways), "ways_tags": ways.select("id", F.inline("tags")), "ways_nodes": el.shape_way_nodes(ways),
    }, out_dir)
    if validate == "report":
        write_tables({"validate_records": extract_violations(parsed)}, f"{out_dir}/reports")
    return elements


def scan_map_files(spark: SparkSession, data_dir: str, out_dir: str | None = None, share_bytes: int | None = None) -> DataFrame:
    """Write every document of ``map_file_blocks`` as one XML file, then read the files with many tasks each.

    Returns one row for each node, way and relation: file, offset in bytes, kind,
    id, and the element's text byte for byte. ``share_bytes`` is how much of a
    file one task reads; it does not change the result.
    """
    out_dir = out_dir or scratch_path(spark, "map-files")
    xml_files.write_files(read_table(spark, data_dir, "map_file_blocks"), out_dir)
    return xml_files.scan_files(spark, out_dir, share_bytes)


def parse_extract_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed element records of the well-formed extract rows."""
    return xml_io.element_records(xml_io.parse_elements(read_table(spark, data_dir, "map_extract")))


def sample_extract_every_kth(spark: SparkSession, data_dir: str, k: int = DEFAULT_EVERY,
                             out_dir: str | None = None) -> DataFrame:
    """Every k-th element of each extract file, in document order.

    Also writes each file's sample as XML documents below ``out_dir/documents``.
    Returns the sampled rows as they were.
    """
    out_dir = out_dir or scratch_path(spark, "extract-sample")
    sample_every_kth(read_table(spark, data_dir, "map_extract"), k).write.mode("overwrite").parquet(f"{out_dir}/rows")
    sample = spark.read.parquet(f"{out_dir}/rows")
    write_sample_documents(sample, f"{out_dir}/documents")
    return sample


def write_sample_documents(sample: DataFrame, out_dir: str) -> None:
    """Write sampled rows as XML documents, in ``seq`` order, below ``out_dir/file=<name>``.

    Rows that are not well-formed cannot stand in a document and are left out.
    """
    elements = xml_io.parse_elements(sample).filter("well_formed")
    xml_io.write_documents(
        elements.select("file", F.col("seq").alias("order"), xml_io.without_declaration(F.col("xml")).alias("line")), out_dir)


# --- writing an extract --------------------------------------------------------

EXTRACT_FILE = "extract"


def current_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current nodes, ways and relations in one shape: all values as text, tags without nulls."""
    frames = {
        "node": el.current_nodes(read_table(spark, data_dir, "map_nodes")),
        "way": el.current_ways(read_table(spark, data_dir, "map_ways")),
        "relation": el.current_relations(read_table(spark, data_dir, "map_relations")),
    }
    out = None
    for kind, df in frames.items():
        def column(name: str, kind_of: str):
            value = F.col(name) if name in df.columns else F.lit(None)
            return value.cast(kind_of).alias(name)
        rows = df.select(
            F.lit(kind).alias("kind"), *[column(a, "string") for a in xml_io.ATTRIBUTES],
            F.filter("tags", lambda t: t["k"].isNotNull() & t["v"].isNotNull()).cast("array<struct<k:string,v:string>>").alias("tags"),
            column("refs", "array<string>"), column("members", "array<struct<type:string,ref:string,role:string>>"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def _written_elements(spark: SparkSession, path: str) -> DataFrame:
    """The elements of written documents in the shape of :func:`current_elements`."""
    e = F.col("e")
    return xml_io.read_document_elements(spark, path).filter("well_formed").select(
        "kind", *[e[f"_{a}"].alias(a) for a in xml_io.ATTRIBUTES],
        e["tag"].cast("array<struct<k:string,v:string>>").alias("tags"),
        F.transform(e["nd"], lambda n: n["_ref"]).alias("refs"),
        e["member"].cast("array<struct<type:string,ref:string,role:string>>").alias("members"),
    )


def _content_hash():
    """One number for everything an element holds; an empty list counts as none."""
    lists = [F.when(F.size(c) > 0, F.to_json(F.struct(c))) for c in ("tags", "refs", "members")]
    return F.xxhash64(F.to_json(F.struct(*xml_io.ATTRIBUTES)), *lists).alias("content")


def write_extract_xml(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write current elements as XML documents, read them back and compare.

    Raises ``ValueError`` when an element is missing or reads back with another
    attribute, tag, reference or member. Returns one row per element read back:
    kind, id, n_attrs, n_tags, n_refs.
    """
    out_dir = out_dir or scratch_path(spark, "extract-xml")
    source = cut_lineage(current_elements(spark, data_dir))
    rank = F.array_position(F.array(*[F.lit(k) for k in xml_io.KINDS]), F.col("kind"))
    xml_io.write_documents(source.select(
        F.lit(EXTRACT_FILE).alias("file"), F.struct(rank.alias("kind"), F.col("id").cast("bigint").alias("id")).alias("order"),
        xml_io.element_xml().alias("line")), out_dir)
    n_attrs = sum((F.col(a).isNotNull().cast("int") for a in xml_io.ATTRIBUTES), F.lit(0))
    n_refs = F.when(F.col("kind") == "way", F.size("refs")).when(F.col("kind") == "relation", F.size("members"))
    # The documents are parsed once, for the comparison and the result.
    written = cut_lineage(_written_elements(spark, out_dir).select(
        "kind", "id", _content_hash(), n_attrs.cast("int").alias("n_attrs"),
        F.coalesce(F.size("tags"), F.lit(0)).alias("n_tags"), F.coalesce(n_refs, F.lit(0)).alias("n_refs")))
    differences = (
        source.select("kind", "id", _content_hash(), F.lit(1).alias("n"))
        .unionByName(written.select("kind", "id", "content", F.lit(-1).alias("n")))
        .groupBy("kind", "id", "content").agg(F.sum("n").alias("n")).filter(F.col("n") != 0)
    )
    first = differences.first()
    if first is not None:
        raise ValueError(f"{first['kind']} {first['id']} reads back from {out_dir} with other content")
    return written.select("kind", F.col("id").cast("bigint").alias("id"), "n_attrs", "n_tags", "n_refs")


# --- publishing and CSV ----------------------------------------------------------

def publish_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the five typed tables as a new version; fail on a repeated id."""
    target = target or scratch_path(spark, "published")
    tables = build_element_tables(spark, data_dir)
    version = pub.publish(spark, tables, target)
    base = f"{target.rstrip('/')}/{version}"
    return row_counts(spark, {t: f"{base}/{t}" for t in TABLE_ORDER})


def export_csv_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five tables as CSV folders; returns (table, rows) read back."""
    out_dir = out_dir or scratch_path(spark, "csv-tables")
    csv_io.export_tables(build_element_tables(spark, data_dir), out_dir)
    loaded = csv_io.load_tables(spark, out_dir)
    frames = [loaded[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows") for t in TABLE_ORDER]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_csv_tables(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Load the CSV tables (exporting them first when no folder is given); returns nodes."""
    if csv_dir is None:
        csv_dir = scratch_path(spark, "csv-tables")
        csv_io.export_tables(build_element_tables(spark, data_dir), csv_dir)
    return csv_io.load_tables(spark, csv_dir)["nodes"]


# --- the same results as DuckDB SQL (shared parts in geowrangle.plans.elements) ---
ELEMENT_TABLE_COUNTS_SQL = "WITH " + _T + " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows FROM t_{t}" for t in TABLE_ORDER
)
ELEMENTS_TO_TABLES_SQL = ELEMENT_TABLE_COUNTS_SQL
PUBLISH_TABLES_SQL = ELEMENT_TABLE_COUNTS_SQL
EXPORT_CSV_TABLES_SQL = ELEMENT_TABLE_COUNTS_SQL
LOAD_CSV_TABLES_SQL = "WITH " + _T + """SELECT id, lat, lon, coalesce("user", '') AS "user", uid, version, changeset,
  coalesce(timestamp, '') AS timestamp FROM t_nodes"""
SAMPLE_EXTRACT_EVERY_KTH_SQL = """SELECT seq, file, xml FROM (
  SELECT *, row_number() OVER (PARTITION BY file ORDER BY seq) - 1 AS pos FROM map_extract) WHERE pos % 30 = 0"""


def _attr_count_sql(attrs: list[str]) -> str:
    return " + ".join(f'CASE WHEN "{a}" IS NOT NULL THEN 1 ELSE 0 END' for a in attrs)


_NODE_ATTRS_SQL = _attr_count_sql(xml_io.ATTRIBUTES)
_WAY_ATTRS_SQL = _attr_count_sql(el.WAY_COLUMNS[:6])
_N_TAGS = "coalesce(len(list_filter(tags, lambda t: t.k IS NOT NULL AND t.v IS NOT NULL)), 0)"
WRITE_EXTRACT_XML_SQL = "WITH " + _T + f""",
current_relations AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
    coalesce(CASE WHEN regexp_matches(regexp_replace(version, '^\\s+|\\s+$', '', 'g'), '^[0-9]+$')
      THEN try_cast(regexp_replace(version, '^\\s+|\\s+$', '', 'g') AS BIGINT) END, 0) DESC,
    timestamp DESC NULLS LAST) AS _r FROM map_relations) WHERE _r = 1)
SELECT 'node' AS kind, id, CAST({_NODE_ATTRS_SQL} AS INTEGER) AS n_attrs,
  CAST({_N_TAGS} AS INTEGER) AS n_tags, 0 AS n_refs FROM current_nodes
UNION ALL SELECT 'way', id, CAST({_WAY_ATTRS_SQL} AS INTEGER), CAST({_N_TAGS} AS INTEGER), CAST(coalesce(len(refs), 0) AS INTEGER)
  FROM current_ways
UNION ALL SELECT 'relation', id, CAST({_WAY_ATTRS_SQL} AS INTEGER), CAST({_N_TAGS} AS INTEGER), CAST(coalesce(len(members), 0) AS INTEGER)
  FROM current_relations"""
