"""Lines and places against plain Python over small made-up maps and the test tables."""

from __future__ import annotations

import math

import pytest

from geowrangle.operators.components import components

NODES = "id long, lat string, lon string, user string, uid long, version string, changeset long, timestamp string, tags array<struct<k:string,v:string>>"
WAYS = "id long, user string, uid long, version string, changeset long, timestamp string, tags array<struct<k:string,v:string>>, refs array<long>"


def _map(spark, folder, nodes, ways=()):
    spark.createDataFrame([(i, lat, lon, "u", 1, "1", 1, "2020-01-01T00:00:00Z", [("name", n)] if n else None)
                           for i, lat, lon, n in nodes], NODES).write.parquet(f"{folder}/map_nodes.parquet")
    spark.createDataFrame([(i, "u", 1, "1", 1, "2020-01-01T00:00:00Z", None, refs) for i, refs in ways], WAYS).write.parquet(f"{folder}/map_ways.parquet")
    spark.createDataFrame([], "old_value string, new_value string").write.parquet(f"{folder}/name_fixes.parquet")
    return str(folder)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}}
