"""XML files cut into blocks against a parser that reads them whole."""

from __future__ import annotations

import random
import tracemalloc
from xml.etree import ElementTree

import pyarrow as pa
import pytest

from geowrangle.plans import etl
from geowrangle.sources import xml_files
from geowrangle.sources.xml_files import file_elements, scan_files, write_files
from tests.conftest import duck

#: A made-up file with markup in comments, character data and values, and elements that are not directly under the root.
AWKWARD = """<?xml version="1.0" encoding="UTF-8"?>
<?note <node id="90"/> ?>
<osm a=">"><!-- <node id="91"/> <!- <way id="92"> --><bounds x='/>'/>
<node id="1" user="é>&lt;--> &#x1F600;"/><node id='2' ><tag k="a" v='"/>'/><!-- </node> --></node>
<![CDATA[ <node id="93"/> <!-- ]]><way id="3"><nd ref="1"/>ß<nd ref="2"/></way><note><node id="94"/></note><node
 id="4"
/></osm>
<!-- <node id="95"/> -->"""


def _blocks(text: str, rng: random.Random, most: int) -> list[tuple[str, int, str]]:
    out, at, offset = [], 0, 0
    while at < len(text):
        part = text[at : at + rng.randrange(1, most + 1)]
        out.append(("f", offset, part))
        at, offset = at + len(part), offset + len(part.encode())
    return out


@pytest.mark.parametrize("most", [1, 7, 60, 10_000])
def test_elements_do_not_depend_on_the_blocks(spark, most):
    rows = spark.createDataFrame(_blocks(AWKWARD, random.Random(most), most), "file string, offset long, text string")
    got = {r["offset"]: r["xml"] for r in file_elements(rows).collect()}
    data = AWKWARD.encode()
    assert all(data[at:].startswith(xml.encode()) for at, xml in got.items())
    parsed = [ElementTree.fromstring(got[at]) for at in sorted(got)]
    assert [(e.tag, e.attrib, len(e)) for e in parsed] == [(e.tag, e.attrib, len(e)) for e in ElementTree.fromstring(data)]


@pytest.mark.parametrize("dataset", ["small_dir", "sf_dir"])
def test_files_become_tables(spark, dataset, request, tmp_path):
    folder = request.getfixturevalue(dataset)
    files = duck(folder).execute(f"SELECT file, string_agg(text, '' ORDER BY \"offset\") FROM '{folder}/map_file_blocks.parquet' GROUP BY file").fetchall()
    want = {}
    for file, text in files:
        for e in ElementTree.fromstring(text.encode()):
            if e.tag in ("node", "way"):
                want[file, e.tag, int(e.get("id"))] = (e.get("user"), e.get("version"), e.get("timestamp"), len(e.findall("nd")))
    rows = etl.xml_file_to_tables(spark, folder, str(tmp_path), validate="report").collect()
    assert {(r["file"], r["kind"], r["id"]): (r["user"], r["version"], r["timestamp"], len(r["refs"])) for r in rows} == want
    text = {file: text.encode() for file, text in files}
    assert all(text[r["file"]][r["offset"] :].startswith(f"<{r['kind']}".encode()) for r in rows) and len(rows) == len(want)
    read = {t: spark.read.parquet(f"{tmp_path}/{t}").count() for t in ("nodes", "nodes_tags", "ways", "ways_tags", "ways_nodes")}
    assert read["nodes"] + read["ways"] == len(rows) and read["nodes_tags"] + read["ways_tags"] == sum(len(r["tags"]) for r in rows)
    assert spark.read.parquet(f"{tmp_path}/reports/validate_records").count() > 0


def test_strict_validation_leaves_the_tables(spark, small_dir, tmp_path):
    with pytest.raises(Exception, match="invalid record"):
        etl.xml_file_to_tables(spark, small_dir, str(tmp_path), validate="strict")
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("share", [7, 100, None])
def test_files_are_shared_at_any_byte(spark, share, tmp_path):
    rows = spark.createDataFrame(_blocks(AWKWARD, random.Random(1), 50), "file string, offset long, text string")
    write_files(rows.union(rows.selectExpr("'g'", "offset", "text")), f"{tmp_path}/files")
    whole = {(r["file"], r["offset"]): r["xml"] for r in file_elements(rows).collect()}
    found = scan_files(spark, f"{tmp_path}/files", share).collect()
    kinds = [("node", 1), ("node", 2), ("way", 3), ("node", 4)]
    assert sorted((r["file"], r["offset"], r["kind"], r["id"]) for r in found) == sorted(
        (file, at, kind, i) for file in "fg" for at, (kind, i) in zip(sorted(at for _, at in whole if not whole["f", at].startswith(("<bounds", "<note"))), kinds))
    assert all(whole["f", r["offset"]] == r["xml"] for r in found)


def test_a_byte_order_mark_counts(spark, tmp_path):
    (tmp_path / "file=m").mkdir()
    (tmp_path / "file=m" / "one.osm").write_bytes(b"\xef\xbb\xbf<osm><node id='1'/></osm>\n")
    assert [tuple(r) for r in scan_files(spark, str(tmp_path), 9).collect()] == [("m", 8, "node", 1, "<node id='1'/>")]


@pytest.mark.parametrize("share", [10_000, None])
def test_scanned_files_hold_every_element(spark, sf_dir, share):
    files = dict(duck(sf_dir).execute(f"SELECT file, string_agg(text, '' ORDER BY \"offset\") FROM '{sf_dir}/map_file_blocks.parquet' GROUP BY file").fetchall())
    want = sorted((file, e.tag, int(e.get("id"))) for file, text in files.items() for e in ElementTree.fromstring(text.encode()) if e.tag in ("node", "way", "relation"))
    rows = etl.scan_map_files(spark, sf_dir, share_bytes=share).collect()
    assert sorted((r["file"], r["kind"], r["id"]) for r in rows) == want
    for r in rows:
        data = files[r["file"]].encode()
        assert data[r["offset"] :].startswith(r["xml"].encode()) and ElementTree.fromstring(r["xml"]).get("id") == str(r["id"])


def test_summaries_hold_the_tags_of_one_block_at_a_time():
    """Made-up blocks of many small tags."""
    n, text = 200, b"<a/>" * 500
    batch = pa.RecordBatch.from_arrays([pa.array(["f"] * n), pa.array(range(n)), pa.array([text] * n, pa.binary())], ["file", "offset", "text"])
    tracemalloc.start()
    try:
        found = list(xml_files._summaries(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found[0]["ends"].to_pylist() == [[0, 1, 2, 3]] * n and peak < 2_000_000
