"""Rules on awkward values, with expected results written by hand."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from geowrangle.functions.cleaning import normalize_phone
from geowrangle.operators.edits import utc_text
from geowrangle.operators.elements import current_nodes
from geowrangle.plans import analytics, edits
from geowrangle.sources import element_table
from geowrangle.streaming.edits import run_apply_edit_feed, utc_hour

NODES = "id long, lat string, lon string, user string, uid long, version string, changeset long, timestamp string, tags array<struct<k:string,v:string>>"
FEED = ("feed_seq long, kind string, action string, id long, version int, changeset long, uid long, user string, edited_at timestamp, "
        "received_at timestamp, lat double, lon double, tags array<struct<k:string,v:string>>, refs array<long>")


@pytest.fixture
def berlin(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_a_phone_number_with_a_final_line_break_stays(spark):
    rows = spark.createDataFrame([("0621 1234567\n",), ("0621 1234567",)], "v string")
    assert [r[0] for r in rows.select(normalize_phone("v")).collect()] == ["0621 1234567\n", "(+49) 621 1234567"]


def test_utc_text_and_hour_around_a_clock_change(berlin):
    # 2024-03-31T02:30:00Z and 2024-10-27T00:30:00Z
    rows = berlin.createDataFrame([(1711852200,), (1729989000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    got = rows.select(utc_text(F.col("t")), F.unix_seconds(utc_hour(F.col("t")))).collect()
    assert [tuple(r) for r in got] == [("2024-03-31T02:30:00Z", 1711850400), ("2024-10-27T00:30:00Z", 1729987200)]


def test_versions_of_any_length_are_compared_as_numbers(spark):
    versions = ["9", "10", "00000000000000000000011", "v99", None, "30000000000000000000", "4000000000000000000"]
    rows = [(1, "1", "1", "u", 1, v, 1, "2020-01-01T00:00:00Z", None) for v in versions]
    assert current_nodes(spark.createDataFrame(rows, NODES)).collect()[0]["version"] == "30000000000000000000"
    assert current_nodes(spark.createDataFrame(rows[:5], NODES)).collect()[0]["version"] == "00000000000000000000011"


def _write(spark, nodes, feed) -> str:
    """A made-up data folder with nodes and edits."""
    folder = tempfile.mkdtemp(prefix="edits-")
    spark.createDataFrame(nodes, NODES).write.parquet(f"{folder}/map_nodes.parquet")
    spark.createDataFrame(feed, FEED).write.parquet(f"{folder}/edit_feed.parquet")
    return folder


def _edit(seq: int, action: str, id_: int, version: int, value: str):
    at = datetime.datetime(2024, 5, 1, 12, seq)
    return (seq, "node", action, id_, version, 1, 1, "u", at, at, 1.0, 1.0, [("name", value)], None)


def test_a_node_made_and_modified_in_the_feed_has_tag_changes(spark):
    folder = _write(spark, [(1, "1", "1", "u", 1, "1", 1, "2020-01-01T00:00:00Z", [("name", "old")])],
                    [_edit(1, "create", 7, 1, "a"), _edit(2, "modify", 7, 2, "b"), _edit(3, "modify", 1, 2, "new")])
    assert sorted(tuple(r) for r in edits.node_tag_changes_from_feed(spark, folder).collect()) == [(1, "name", "old", "new"), (7, "name", None, "b")]


def test_a_restart_with_the_base_keeps_applied_edits(spark):
    folder = _write(spark, [(1, "1", "1", "u", 1, "1", 1, "2020-01-01T00:00:00Z", None)], [_edit(1, "modify", 1, 2, "new"), _edit(2, "create", 2, 1, "x")])
    base, feed = edits.base_nodes(spark, folder), f"{folder}/edit_feed.parquet"
    runs = [sorted((r["id"], r["version"]) for r in run_apply_edit_feed(spark, base, feed, f"{folder}/table", f"{folder}/progress").collect())
            for _ in range(2)]
    assert runs == [[(1, 2), (2, 1)]] * 2 and not element_table.table_exists(spark, f"{folder}/none")


def test_no_elements_have_no_users(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], NODES).write.parquet(f"{folder}/map_nodes.parquet")
    spark.createDataFrame([], NODES + ", refs array<long>").write.parquet(f"{folder}/map_ways.parquet")
    assert analytics.count_unique_users(spark, folder).first()[0] == 0 and analytics.approx_unique_users(spark, folder).first()[0] == 0
