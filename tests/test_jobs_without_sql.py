"""Jobs whose result SQL cannot state: checked against brute force, bounds or round trips."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geowrangle.plans import analytics, edits, etl, quality
from geowrangle.plans.tables import element_tables
from geowrangle.sources import csv as csv_io
from geowrangle.sources import element_table as et
from geowrangle.sources import publish as pub
from geowrangle.streaming import edits as stream_edits
from geowrangle.streaming import extract as stream_extract
from tests.conftest import data_root, duck, normalized


def _brute_parse(xml: str):
    """Parse one extract row with the standard library; None when malformed."""
    try:
        e = ET.fromstring(xml)
    except ET.ParseError:
        return None
    tags = [(t.get("k"), t.get("v")) for t in e if t.tag == "tag"] or None
    refs = [n.get("ref") for n in e if n.tag == "nd"] if e.tag == "way" else None
    return (e.tag, e.get("id"), e.get("lat"), e.get("user"), e.get("version"), tags, refs or None)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_parse_extract_matches_standard_parser(spark, dataset):
    data_dir = f"{data_root()}/{dataset}"
    rows = pq.read_table(f"{data_dir}/map_extract.parquet").to_pylist()
    want = {r["seq"]: _brute_parse(r["xml"]) for r in rows}
    got = {r["seq"]: (r["kind"], r["id"], r["lat"], r["user"], r["version"],
                      [tuple(t) for t in r["tags"]] if r["tags"] else None, r["refs"])
           for r in etl.parse_extract_elements(spark, data_dir).collect()}
    assert set(got) == {s for s, v in want.items() if v is not None}
    for seq, rec in got.items():
        assert rec == want[seq], seq


def test_extract_to_tables_counts(spark, sf_dir, tmp_path):
    rows = pq.read_table(f"{sf_dir}/map_extract.parquet").to_pylist()
    parsed = [ET.fromstring(r["xml"]) if _brute_parse(r["xml"]) else None for r in rows]
    nodes = [e for e in parsed if e is not None and e.tag == "node"]
    ways = [e for e in parsed if e is not None and e.tag == "way"]
    counts = {r["table"]: r["rows"] for r in etl.extract_to_tables(spark, sf_dir, str(tmp_path / "out")).collect()}
    assert counts["quarantine"] == sum(1 for e in parsed if e is None)
    assert counts["nodes"] == len(nodes) and counts["ways"] == len(ways)
    assert counts["ways_nodes"] == sum(1 for w in ways for c in w if c.tag == "nd")
    streamed = {r["table"]: r["rows"] for r in stream_extract.stream_extract_to_tables(spark, sf_dir).collect()}
    assert streamed == counts


def test_approx_unique_users_within_two_percent(spark, sf_dir):
    exact = analytics.count_unique_users(spark, sf_dir).first()["n"]
    approx = analytics.approx_unique_users(spark, sf_dir).first()["approx_n"]
    assert abs(approx - exact) <= 0.02 * exact


def test_approx_top_tag_keys_bounds(spark, sf_dir):
    con = duck(sf_dir)
    exact = dict(con.execute(analytics._W + "SELECT key, count(*) FROM cleaned_tags WHERE kind = 'node' GROUP BY key").fetchall())
    total = sum(exact.values())
    got = analytics.approx_top_tag_keys(spark, sf_dir).collect()
    assert len(got) == 10
    for r in got:
        assert abs(r["approx_n"] - exact[r["key"]]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {k for k, c in exact.items() if c > tenth + 0.002 * total}
    assert must <= {r["key"] for r in got}


def test_sample_does_not_depend_on_split(spark, sf_dir):
    extract = spark.read.parquet(f"{sf_dir}/map_extract.parquet")
    from geowrangle.operators.sample import sample_every_kth
    one = sample_every_kth(extract.coalesce(1), 30).collect()
    many = sample_every_kth(extract.repartition(7), 30).collect()
    assert normalized(one) == normalized(many)


def _documents(folder):
    """The root of every written part file; each must parse alone."""
    return [ET.fromstring(p.read_bytes()) for p in sorted(folder.glob("part-*"))]


def test_sample_documents_are_xml(spark, sf_dir, tmp_path):
    sample = etl.sample_extract_every_kth(spark, sf_dir, out_dir=str(tmp_path)).collect()
    for name in {r["file"] for r in sample}:
        want = [_brute_parse(r["xml"])[:2] for r in sorted(sample, key=lambda r: r["seq"])
                if r["file"] == name and _brute_parse(r["xml"])]
        roots = _documents(tmp_path / "documents" / f"file={name}")
        assert [(e.tag, e.get("id")) for root in roots for e in root] == want
        assert {root.tag for root in roots} == {"osm"}


def test_write_extract_xml_round_trip(spark, small_dir, tmp_path):
    back = etl.write_extract_xml(spark, small_dir, str(tmp_path))
    roots = _documents(tmp_path / "file=extract")
    assert sum(len(root) for root in roots) == back.count() == etl.current_elements(spark, small_dir).count()


def test_write_extract_xml_fails_on_text_xml_cannot_hold(spark, small_dir, tmp_path):
    # A control character, made up for this test, has no form in XML 1.0.
    for table in ("map_nodes", "map_ways", "map_relations"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet").limit(3)
        rows.withColumn("user", F.lit("a\x01b")).write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(ValueError, match="other content"):
        etl.write_extract_xml(spark, str(tmp_path), str(tmp_path / "out"))


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up rows with commas, quotes, line breaks and padding.
    rows = [(1, 1.5, 2.5, 'a, "b"\nc', 7, 1, 9, "  t  "), (2, None, None, None, None, None, None, ""),
            (3, -0.25, 8.0, "Ünïcode  ", 8, 2, 10, "x")]
    df = spark.createDataFrame(rows, "id bigint, lat double, lon double, user string, uid bigint, version int, changeset bigint, timestamp string")
    path = str(tmp_path / "nodes")
    csv_io.write_csv_table(df, "nodes", path)
    back = {r["id"]: r for r in csv_io.read_csv_table(spark, "nodes", path).collect()}
    assert back[1]["user"] == 'a, "b"\nc' and back[1]["timestamp"] == "  t  "
    assert back[2]["user"] == "" and back[2]["lat"] is None and back[2]["timestamp"] == ""
    assert back[3]["user"] == "Ünïcode  " and back[3]["lat"] == -0.25


def test_csv_load_fails_on_missing_header(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.createDataFrame([(1,)], "id bigint").write.options(header=True).csv(path)
    with pytest.raises(ValueError):
        csv_io.read_csv_table(spark, "nodes", path)


def test_publish_refuses_repeated_ids(spark, sf_dir, tmp_path):
    target = str(tmp_path / "pub")
    tables = etl.build_element_tables(spark, sf_dir)
    pub.publish(spark, tables, target)
    first = pub.current_version(spark, target)
    bad = dict(tables)
    bad["nodes"] = tables["nodes"].unionByName(tables["nodes"].limit(1))
    with pytest.raises(ValueError):
        pub.publish(spark, bad, target)
    assert pub.current_version(spark, target) == first
    assert pub.read_published(spark, target)["nodes"].count() == tables["nodes"].count()


def test_strict_validation_fails(spark, sf_dir):
    with pytest.raises(Exception, match="invalid record:"):
        quality.validate_records(spark, sf_dir, strict=True).collect()


def test_quarantine_and_valid_nodes_partition_the_rows(spark, sf_dir):
    from geowrangle.operators.quality import quarantine_nodes, valid_nodes
    raw = spark.read.parquet(f"{sf_dir}/map_nodes.parquet")
    assert quarantine_nodes(raw).count() + valid_nodes(raw).count() == raw.count()


def _split_feed(spark, sf_dir, folder, parts=4):
    feed = spark.read.parquet(f"{sf_dir}/edit_feed.parquet")
    bounds = feed.approxQuantile("feed_seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [-1] + bounds + [float("inf")]
    for i in range(parts):
        chunk = feed.filter((F.col("feed_seq") > edges[i]) & (F.col("feed_seq") <= edges[i + 1]))
        chunk.coalesce(1).write.parquet(f"{folder}/part{i}")
    return feed.schema


def test_stream_apply_survives_restart_and_batching(spark, sf_dir, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    stage = tmp_path / "stage"
    _split_feed(spark, sf_dir, str(stage))
    ck, table = str(tmp_path / "ck"), str(tmp_path / "nodes")
    base = edits.base_nodes(spark, sf_dir)
    # Files arrive in two rounds; the second run restarts from the checkpoint.
    import shutil
    for i in range(2):
        for f in (stage / f"part{i}").glob("*.parquet"):
            shutil.copy(f, src / f"p{i}-{f.name}")
    stream_edits.run_apply_edit_feed(spark, base, str(src), table, ck, max_files=1)
    for i in range(2, 4):
        for f in (stage / f"part{i}").glob("*.parquet"):
            shutil.copy(f, src / f"p{i}-{f.name}")
    result = stream_edits.run_apply_edit_feed(spark, None, str(src), table, ck, max_files=1)
    assert normalized(result.collect()) == normalized(edits.apply_edit_feed(spark, sf_dir).collect())


def test_stream_counts_survive_restart(spark, sf_dir, tmp_path):
    src = tmp_path / "feed"
    stage = tmp_path / "stage"
    src.mkdir()
    _split_feed(spark, sf_dir, str(stage), parts=2)
    import shutil
    ck1, ck2 = str(tmp_path / "ck1"), str(tmp_path / "ck2")
    out1, out2 = str(tmp_path / "o1"), str(tmp_path / "o2")
    for i in range(2):
        for f in (stage / f"part{i}").glob("*.parquet"):
            shutil.copy(f, src / f"p{i}-{f.name}")
        hourly = stream_edits.run_edit_counts_hourly(spark, str(src), out1, ck1)
        users = stream_edits.run_contributor_counts(spark, str(src), out2, ck2)
    con = duck(sf_dir)
    assert normalized(hourly.collect()) == normalized(con.execute(edits.STREAM_EDIT_COUNTS_HOURLY_SQL).fetchall())
    assert normalized(users.collect()) == normalized(con.execute(edits.STREAM_CONTRIBUTOR_COUNTS_SQL).fetchall())


def test_feed_is_applied_once_whatever_the_batches(spark, sf_dir, tmp_path):
    want = normalized(edits.apply_edit_feed(spark, sf_dir).collect())
    table = str(tmp_path / "nodes")
    assert normalized(edits.apply_edit_feed(spark, sf_dir, table, batch_rows=700).collect()) == want
    folders = sorted(p.name for p in (tmp_path / "nodes").iterdir())
    assert normalized(edits.apply_edit_feed(spark, sf_dir, table, batch_rows=700).collect()) == want
    assert sorted(p.name for p in (tmp_path / "nodes").iterdir()) == folders
    assert normalized(edits.sync_node_table(spark, sf_dir, table).collect()) == want


def test_stop_before_commit_leaves_the_table_as_it_was(spark, sf_dir, tmp_path, monkeypatch):
    table = str(tmp_path / "nodes")
    et.create_table(edits.base_nodes(spark, sf_dir), table)
    before = normalized(et.read_table(spark, table).collect())
    feed = spark.read.parquet(f"{sf_dir}/edit_feed.parquet")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(et, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            et.append_edits(spark, table, feed)
    assert normalized(et.read_table(spark, table).collect()) == before
    # Late halves of the feed arrive after a compaction.
    et.append_edits(spark, table, feed.filter("feed_seq % 2 = 0"))
    et.compact_table(spark, table)
    et.append_edits(spark, table, feed.filter("feed_seq % 2 = 1"))
    want = edits.apply_edit_feed(spark, sf_dir)
    assert normalized(et.read_table(spark, table).collect()) == normalized(want.collect())


def test_split_invalid_nodes_partitions_rows(spark, sf_dir, tmp_path):
    counts = {r["table"]: r["rows"] for r in quality.split_invalid_nodes(spark, sf_dir, str(tmp_path / "q")).collect()}
    assert counts["quarantine"] + counts["nodes"] == spark.read.parquet(f"{sf_dir}/map_nodes.parquet").count()
    assert counts["quarantine"] == quality.quarantine_invalid_nodes(spark, sf_dir).count()


def test_positions_cross_bucket_boundaries(spark):
    from geowrangle.operators.sample import positions_in_file
    # Made-up rows: sparse and negative sequence numbers over two files.
    seqs = [-70000, -5, 0, 3, 65535, 65536, 200000, 200001]
    rows = [(s, "a" if i % 3 else "b", f"<node id='{i}'/>") for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, "seq bigint, file string, xml string")
    got = {r["seq"]: r["position"] for r in positions_in_file(df, span=4).collect()}
    for f in ("a", "b"):
        ordered = sorted(s for s, ff, _ in rows if ff == f)
        assert [got[s] for s in ordered] == list(range(len(ordered)))


def test_refresh_of_published_tables(spark, sf_dir, tmp_path):
    target = str(tmp_path / "published")
    etl.publish_tables(spark, sf_dir, target)
    before = {t: normalized(df.collect()) for t, df in pub.read_published(spark, target).items()}
    first = {r["table"]: tuple(r)[1:] for r in edits.refresh_published_tables(spark, sf_dir, target).collect()}
    after = {t: normalized(df.collect()) for t, df in pub.read_published(spark, target).items()}
    for table, (rows, added, removed) in first.items():
        old, new = Counter(before[table]), Counter(after[table])
        assert (rows, added, removed) == (len(after[table]), (new - old).total(), (old - new).total()) and added > 0
    assert after["nodes"] == normalized(edits.apply_edit_feed(spark, sf_dir).drop("tags").collect())
    version = pub.current_version(spark, target)
    again = edits.refresh_published_tables(spark, sf_dir, target).collect()
    assert [tuple(r) for r in again] == [(t, first[t][0], 0, 0) for t in first]
    assert pub.current_version(spark, target) == version
    # Tables that the refresh itself published are compared by edited elements only.
    own = edits.refresh_published_tables(spark, sf_dir, str(tmp_path / "own")).collect()
    assert {r["table"]: tuple(r)[1:] for r in own} == first


def test_a_refresh_counts_changes_after_new_edits_and_stops(spark, small_dir, tmp_path, monkeypatch):
    data, target = str(tmp_path / "data"), str(tmp_path / "published")
    for name in ("map_nodes", "map_ways", "name_fixes"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    feed = spark.read.parquet(f"{small_dir}/edit_feed.parquet")
    last = feed.agg(F.max("feed_seq")).first()[0]
    before = {t: normalized(df.collect()) for t, df in element_tables(spark, small_dir).items()}

    def stop(*_):
        raise InterruptedError

    # The feed is empty at first and grows twice. The second run stops before it publishes, the third has no newer edits.
    for start, end, stops in ((-1, -1, False), (-1, last // 2, True), (last, last, False), (last // 2, last, False)):
        feed.filter((F.col("feed_seq") > start) & (F.col("feed_seq") <= end)).write.mode("append").parquet(f"{data}/edit_feed.parquet")
        if stops:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(pub, "publish", stop)
                edits.refresh_published_tables(spark, data, target)
            continue
        found = {r["table"]: tuple(r)[1:] for r in edits.refresh_published_tables(spark, data, target).collect()}
        after = {t: normalized(df.collect()) for t, df in pub.read_published(spark, target).items()}
        for table, rows in after.items():
            old, new = Counter(before[table]), Counter(rows)
            assert found[table] == (len(rows), (new - old).total(), (old - new).total())
        before = after
    assert after["nodes"] == normalized(edits.apply_edit_feed(spark, small_dir).drop("tags").collect())


def test_many_batches_leave_few_folders_in_use(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(et, "MERGED_FOLDERS", 3)
    monkeypatch.setattr(et, "COMMITS_PER_FOLDER", 4)
    table, feed = str(tmp_path / "nodes"), spark.read.parquet(f"{small_dir}/edit_feed.parquet")
    et.create_table(edits.base_nodes(spark, small_dir), table)
    for part in range(20):
        assert et.state_number(spark, table) == part
        et.append_edits(spark, table, feed.filter(F.col("feed_seq") % 20 == part))
    assert len(et._committed(spark, table)["edits"]) <= 6
    want = edits.apply_edit_feed(spark, small_dir)
    assert normalized(et.read_table(spark, table).collect()) == normalized(want.collect())


def test_ways_and_their_nodes_are_published_together(spark, small_dir, tmp_path):
    root = str(tmp_path / "edited")
    ways = {r["id"]: r["node_ids"] for r in stream_edits.stream_apply_edit_feed_ways(spark, small_dir, root).collect()}
    version = pub.current_version(spark, f"{root}/tables")
    tables = pub.read_published(spark, f"{root}/tables", ["ways", "ways_nodes"])
    assert {r["id"] for r in tables["ways"].collect()} == set(ways)
    rows = sorted((r["id"], r["position"], r["node_id"]) for r in tables["ways_nodes"].collect() if r["node_id"] is not None)
    assert rows == sorted((i, at, n) for i, nodes in ways.items() for at, n in enumerate(nodes) if n is not None)
    stream_edits.stream_apply_edit_feed_ways(spark, small_dir, root)
    assert pub.current_version(spark, f"{root}/tables") == version
