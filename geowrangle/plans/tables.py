"""The five element tables as DataFrames, built from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geowrangle.operators import elements as el
from geowrangle.operators import tags as tg
from geowrangle.sources.tables import read_name_fixes, read_table


def element_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """nodes, nodes_tags, ways, ways_tags, ways_nodes over current elements.

    Orphan references and nulls are kept; the tables are lazy DataFrames that
    share the two current-element shuffles through exchange reuse.
    """
    nodes = el.current_nodes(read_table(spark, data_dir, "map_nodes"))
    ways = el.current_ways(read_table(spark, data_dir, "map_ways"))
    return flat_tables(el.shape_nodes(nodes), nodes, ways, read_name_fixes(spark, data_dir))


def flat_tables(shaped_nodes: DataFrame, nodes: DataFrame, ways: DataFrame, fixes: DataFrame) -> dict[str, DataFrame]:
    """The five tables from typed nodes, and nodes and ways with their raw tags and references."""
    return {
        "nodes": shaped_nodes,
        "nodes_tags": tg.clean_tags(tg.explode_tags(nodes), fixes).select("id", "key", "value", "type"),
        "ways": el.shape_ways(ways),
        "ways_tags": tg.clean_tags(tg.explode_tags(ways), fixes).select("id", "key", "value", "type"),
        "ways_nodes": el.shape_way_nodes(ways),
    }
