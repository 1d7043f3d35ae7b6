"""Areas, moments and conflicts against plain Python, over small made-up maps and the test tables."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from geowrangle.operators.rings import join_rings
from geowrangle.operators.timeline import as_of, close_pairs
from geowrangle.plans import edits, elements, history
from geowrangle.streaming import sessions
from tests.conftest import assert_same, duck


def _inside(p, corners) -> bool:
    odd = False
    for a, b in zip(corners, corners[1:] + corners[:1]):
        if min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]) and (b[0] - a[0]) * (p[1] - a[1]) == (b[1] - a[1]) * (p[0] - a[0]):
            return True
        if (a[0] > p[0]) != (b[0] > p[0]) and p[1] < a[1] + (p[0] - a[0]) / (b[0] - a[0]) * (b[1] - a[1]):
            odd = not odd
    return odd


def _moment(seconds: float) -> datetime.datetime:
    return datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=seconds)


def test_as_of_takes_the_greatest_state_so_far(spark):
    rng = random.Random(4)
    events = [(rng.randrange(4), rng.randrange(40) * 20_000, rng.randrange(50)) for _ in range(60)]
    asked = [(i, rng.randrange(5), rng.randrange(45) * 20_000) for i in range(200)]
    got = as_of(spark.createDataFrame([(i, k, _moment(t)) for i, k, t in asked], "n int, k int, t timestamp"),
                spark.createDataFrame([(k, _moment(t), s) for k, t, s in events], "k int, t timestamp, s int"), "k", "t", "s")
    assert {r["n"]: r["s"] for r in got.collect()} == {i: max((s for a, b, s in events if a == k and b <= t), default=None) for i, k, t in asked}


def test_close_pairs_are_found_once(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(3), rng.randrange(-300, 300)) for i in range(80)]
    got = close_pairs(spark.createDataFrame([(i, k, datetime.datetime.fromtimestamp(t, datetime.timezone.utc)) for i, k, t in rows], "n int, k int, t timestamp"),
                      ["k"], "t", "n", 30, F.col("a.n") % 5 != F.col("b.n") % 5)
    want = [(a[0], b[0]) for a in rows for b in rows if a[1] == b[1] and (a[2], a[0]) < (b[2], b[0]) and b[2] - a[2] <= 30 and a[0] % 5 != b[0] % 5]
    assert sorted((r["a"]["n"], r["b"]["n"]) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_edit_conflicts_match_sql(spark, dataset, sf_dir):
    folder = sf_dir.replace("sf0.01", dataset)
    assert_same(history.edit_conflicts(spark, folder), duck(folder), history.EDIT_CONFLICTS_SQL)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_way_lines_at_edits_replay_the_feed(spark, dataset, sf_dir):
    folder = sf_dir.replace("sf0.01", dataset)
    base = {r["id"]: (r["version"] or 0, (r["lat"], r["lon"])) for r in elements.shape_nodes(spark, folder).collect()}
    feed = {r["feed_seq"]: r for r in spark.read.parquet(f"{folder}/edit_feed.parquet").collect()}
    moves = defaultdict(list)
    for r in feed.values():
        if r["kind"] == "node":
            moves[r["id"]].append((r["edited_at"], (r["version"], r["edited_at"], r["feed_seq"]), None if r["action"] == "delete" else (r["lat"], r["lon"])))

    def place(node, moment):
        last = max(((rank, at) for edited, rank, at in moves[node] if edited <= moment), default=None)
        if last and (node not in base or last[0][0] > base[node][0]):
            return last[1]
        return base.get(node, (0, None))[1]

    want = {}
    for r in feed.values():
        if r["kind"] == "way" and r["action"] != "delete":
            found = [place(n, r["edited_at"]) for n in r["refs"] or []]
            want[r["feed_seq"]] = (r["id"], [p for p in found if p and None not in p], sum(not p or None in p for p in found))
    got = {r["feed_seq"]: (r["id"], [tuple(p) for p in r["points"]], r["missing"]) for r in history.way_lines_at_edits(spark, folder).collect()}
    assert got == want and len(want) > 10


def test_a_modified_node_without_a_base_has_no_tags_before(spark, tmp_path, sf_dir):
    """A made-up edit with version 0 of a node that the base map does not hold."""
    for table in ("map_nodes", "name_fixes"):
        spark.read.parquet(f"{sf_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    schema = spark.read.parquet(f"{sf_dir}/edit_feed.parquet").schema
    edit = {"feed_seq": 1, "kind": "node", "action": "modify", "id": 5, "version": 0, "changeset": 1, "edited_at": _moment(0), "received_at": _moment(1), "tags": [("name", "x")]}
    spark.createDataFrame([tuple(edit.get(c) for c in schema.names)], schema).write.parquet(f"{tmp_path}/edit_feed.parquet")
    assert [tuple(r) for r in edits.node_tag_changes_from_feed(spark, str(tmp_path)).collect()] == [(5, "name", None, "x")]


def test_rings_of_lines_in_any_order_and_direction():
    """Made-up lines: a ring in pieces, a ring of one line, a gap, a figure of eight, and two lines with the same ends."""
    ring, alone, gap = [(7, [1, 2, 3]), (5, [5, 4, 3]), (9, [5, 1])], [(2, [10, 11, 12, 10])], [(3, [20, 21]), (4, [22, 21])]
    eight, pair = [(30, [40, 41, 40]), (31, [42, 40]), (32, [40, 43, 42])], [(50, [60, 61]), (51, [60, 62, 61])]
    for seed in range(5):
        rows = [(w, nodes[:: random.Random(seed * w).choice([1, -1])]) for w, nodes in ring + alone + gap + eight + pair]
        random.Random(seed).shuffle(rows)
        got = {r[0]: r[1:] for r in join_rings(rows)}
        assert {k: v[:2] for k, v in got.items()} == {5: (3, 0), 2: (1, 0), 3: (2, 2), 30: (3, 0), 50: (2, 0)}
        assert got[3][2] is None and got[30][2] is None
        steps = [{frozenset(p) for p in zip(got[k][2], got[k][2][1:])} for k in (5, 2, 50)]
        assert steps == [{frozenset(p) for _, nodes in of for p in zip(nodes, nodes[1:])} for of in (ring, alone, pair)]
        assert all(got[k][2][0] == got[k][2][-1] for k in (5, 2, 50))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_editing_sessions_match_sql(spark, dataset, sf_dir):
    folder = sf_dir.replace("sf0.01", dataset)
    assert_same(sessions.stream_editing_sessions(spark, folder), duck(folder), sessions.STREAM_EDITING_SESSIONS_SQL)


def test_sessions_do_not_depend_on_batches_and_restarts(spark, tmp_path, sf_dir):
    """Made-up edits: pauses of exactly an hour and a microsecond more, copies at the edge of two files, late ones, no editor."""
    schema = spark.read.parquet(f"{sf_dir}/edit_feed.parquet").schema
    rng, rows, hour = random.Random(12), [], 3600
    made = [(rng.choice([1, 2, None]), round(rng.random() * 300) * hour / 4) for _ in range(150)] + [(3, 0), (3, hour), (3, 2 * hour + 1e-6)]
    for seq, (uid, at) in enumerate(made):
        rows.append({"feed_seq": seq, "kind": "node", "action": "modify", "id": seq % 7, "version": 1, "changeset": 1, "uid": uid, "edited_at": _moment(at),
                     "received_at": _moment(at + rng.choice([0, 5, 24 * hour, 24 * hour + 1]))})
    rows = sorted([r for r in rows for _ in range(1 + (r["feed_seq"] % 4 == 0))], key=lambda r: (r["received_at"], r["feed_seq"]))
    feed, root = tmp_path / "feed", str(tmp_path / "state")
    for stop in range(0, len(rows), 40):
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows[stop : stop + 40]], schema).coalesce(1).write.mode("append").parquet(str(feed))
        if stop in (40, 120):
            sessions.run_editing_sessions(spark, str(feed), root, max_files=2)
    got = sessions.run_editing_sessions(spark, str(feed), root, max_files=1)
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).coalesce(1).write.parquet(f"{tmp_path}/whole")
    con = duck(str(tmp_path))
    con.execute(f"CREATE VIEW edit_feed AS SELECT * FROM read_parquet('{tmp_path}/whole/*.parquet')")
    assert_same(got, con, sessions.STREAM_EDITING_SESSIONS_SQL)
    late = sorted(r["feed_seq"] for r in spark.read.parquet(f"{root}/late").collect())
    assert late == sorted({r["feed_seq"] for r in rows if (r["received_at"] - r["edited_at"]).total_seconds() > 24 * hour})
    assert spark.read.parquet(f"{root}/finished").count() > 0
