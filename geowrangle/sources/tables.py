"""Reading the raw element tables from a folder of Parquet files.

Each table lives at ``<data_dir>/<name>.parquet``. Only the columns a query
selects are read: Catalyst prunes the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("map_nodes", "map_ways", "map_relations", "map_extract", "edit_feed", "name_fixes")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_name_fixes(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    """The canonical-name mapping (old_value, new_value).

    With ``with_position`` the rows also carry their storage position
    (file path, row index inside the file), which the literal cleaning preset
    needs to find the last stored mapping row.
    """
    df = read_table(spark, data_dir, "name_fixes")
    if with_position:
        return df.select("old_value", "new_value", "_metadata.file_path", "_metadata.row_index")
    return df.select("old_value", "new_value")
