"""CSV export and import of the element tables.

Files are UTF-8 with a header row and the fixed column order. Values are
quoted where needed and quotes are doubled, so commas, quotes, line breaks and
surrounding spaces survive; a null is an empty field. Reading matches columns
by header name and restores the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.schemas import TABLE_COLUMNS, TABLE_ORDER

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
}


def write_csv_table(df: DataFrame, table: str, path: str) -> None:
    """Overwrite one table's CSV folder with the columns in declared order."""
    cols = [c for c, _ in TABLE_COLUMNS[table]]
    df.select(*cols).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read one table's CSV folder by header name into its declared types.

    Empty text fields load as empty strings; empty or unparsable numbers load
    as null. A missing header column fails the load.
    """
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    missing = [c for c, _ in TABLE_COLUMNS[table] if c not in raw.columns]
    if missing:
        raise ValueError(f"{table}: CSV header lacks column(s) {', '.join(missing)}")
    cols = []
    for c, t in TABLE_COLUMNS[table]:
        v = F.col(f"`{c}`")
        cols.append(F.coalesce(v, F.lit("")).alias(c) if t == "string" else v.try_cast(t).alias(c))
    return raw.select(*cols)


def export_tables(tables: dict[str, DataFrame], out_dir: str) -> None:
    for table in TABLE_ORDER:
        write_csv_table(tables[table], table, f"{out_dir}/{table}")


def load_tables(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    return {table: read_csv_table(spark, table, f"{csv_dir}/{table}") for table in TABLE_ORDER}
