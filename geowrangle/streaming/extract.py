"""Incremental extract ETL: extract rows arriving as a stream become table rows.

Each micro-batch is parsed once and appended to the five tables, the quarantine
and the violation report. A batch writes into its own ``batch_id=<n>`` folder
with overwrite, so a batch replayed after a failure replaces its own output
and no row is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geowrangle.plans.etl import extract_tables, extract_violations, row_counts
from geowrangle.schemas import TABLE_ORDER
from geowrangle.session import cut_lineage, scratch_path
from geowrangle.sources import xml as xml_io
from geowrangle.sources.tables import read_name_fixes, table_path
from geowrangle.streaming.common import read_stream, run_available

OUTPUTS = TABLE_ORDER + ["quarantine"]


def run_extract_stream(spark: SparkSession, extract_path: str, name_fixes: DataFrame, out_dir: str,
                       checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Run the extract ETL over everything available; returns (table, rows)."""
    out_dir = out_dir.rstrip("/")
    schema = spark.read.parquet(extract_path).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = cut_lineage(xml_io.parse_elements(batch))
        tables = extract_tables(parsed, name_fixes)
        tables["validate_records"] = extract_violations(parsed)
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")

    stream = read_stream(spark, extract_path, schema, max_files)
    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)
    return row_counts(spark, {t: f"{out_dir}/{t}" for t in OUTPUTS})


def stream_extract_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract ETL run as a stream over the extract table."""
    root = scratch_path(spark, "extract-stream")
    return run_extract_stream(spark, table_path(data_dir, "map_extract"), read_name_fixes(spark, data_dir),
                              f"{root}/tables", f"{root}/checkpoint")
