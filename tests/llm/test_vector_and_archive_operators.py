"""Embedding and archive operators against plain versions, on small rows made up here."""

from __future__ import annotations

import gzip
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from geowrangle.llm import archives, embedding_dedup, nearest

VECTORS = "vec_id long, embedding array<float>, label int, id string, key string"


def _vectors(n: int, width: int = 16) -> list[tuple]:
    """Made-up vectors in tight groups, with rows that cannot be compared."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((n // 8, width))
    rows = [(i, (centres[i % len(centres)] + 0.15 * rng.standard_normal(width)).tolist(), int(i % len(centres) % 3), "x", "y") for i in range(n)]
    rows += [(n + i, rows[0][1], 0, "x", "y") for i in range(60)]  # many copies
    nan, inf = float("nan"), float("inf")
    return rows + [(n + 100, None, 0, None, None), (n + 101, [0.0] * width, 0, "x", "y"), (n + 102, [nan] * width, 0, "x", "y"), (n + 103, [None] * width, 0, "x", "y"),
                   (n + 104, [inf] * width, 0, "x", "y"), (n + 105, rows[0][1], None, "x", "y"), (n + 106, [], 0, "x", "y"), (None, rows[0][1], 0, "x", "y")]


def _good(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[0] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]


def test_labels_may_be_text(spark):
    rows = spark.createDataFrame(_vectors(160), VECTORS)
    named = rows.withColumn("label", F.concat(F.lit("topic "), F.col("label").cast("string")))
    got, want = (sorted(map(repr, embedding_dedup.near_duplicates(df).collect())) for df in (named, rows))
    assert got == want and any("n_links=0" not in row for row in want)


@pytest.mark.parametrize("part_rows", [1000, 20])
def test_links_equal_all_comparisons(spark, part_rows):
    rows = _vectors(400)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in
           embedding_dedup.near_duplicates(spark.createDataFrame(rows, VECTORS), part_rows=part_rows).collect()}
    known = [r for r in _good(rows) if r[2] is not None]
    unit = np.array([r[1] for r in known], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in known])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(len(known))
    for _ in known:
        group = np.minimum(group, np.where(linked, group, len(known)).min(axis=1))
    found = sum(got[r[0]][0] for r in known)
    assert found <= linked.sum() and found >= 0.98 * linked.sum()
    assert np.mean([got[r[0]][1] == known[g][0] for r, g in zip(known, group)]) > 0.98
    others = {r[0] for r in rows} - {r[0] for r in known}
    assert all(got[i] == (0, i, True) for i in others) and len(got) == len(rows)


@pytest.mark.parametrize("common", [0.0, 0.7, 0.9])
def test_links_are_found_among_vectors_with_a_common_direction(spark, common):
    rng, n = np.random.default_rng(4), 1000
    spread = rng.standard_normal((n, 64))
    one = np.sqrt(1 - common**2) * spread / np.linalg.norm(spread, axis=1, keepdims=True) + common * np.eye(64)[0]
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    turn = rng.standard_normal((n, 64))
    turn -= (turn * one).sum(axis=1, keepdims=True) * one
    two = 0.935 * one + np.sqrt(1 - 0.935**2) * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    both = np.concatenate([one, two]).astype(np.float32)
    unit = both / np.linalg.norm(both.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum() - 2 * n
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(both.tolist())], "vec_id long, embedding array<float>, label int")
    found = embedding_dedup.near_duplicates(rows).agg(F.sum("n_links")).first()[0]
    assert links >= 2 * n and 0.998 * links <= found <= links


def test_vector_operators_on_an_empty_table(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert embedding_dedup.near_duplicates(empty).count() == 0 and nearest.nearest_neighbours(empty, F.col("vec_id") % 20 == 0).count() == 0


def test_nearest_neighbours_against_all_products(spark):
    rows = _vectors(3000)
    got = nearest.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, block_rows=1000).toPandas()
    known = _good(rows)
    ids, matrix = np.array([r[0] for r in known]), np.array([r[1] for r in known], np.float32).astype(float)
    hits = total = 0
    for q in np.flatnonzero(ids % 20 == 0):
        product = matrix @ matrix[q]
        best = [i for i in np.lexsort((ids, -product)) if i != q][:20]
        mine = got[got["query_id"] == ids[q]].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 21)) and mine["score"].is_monotonic_decreasing
        hits, total = hits + len(set(ids[best]) & set(mine["vec_id"])), total + 20
    assert hits >= 0.9 * total


def test_few_rows_are_all_neighbours(spark):
    rows = [(0, [1.0, 0.0], 0, "x", "y"), (1, [2.0, 0.0], 0, "x", "y"), (2, [2.0, 0.0], 0, "x", "y"), (3, [-1.0, 0.0], 0, "x", "y")]
    got = nearest.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0).sort("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


def test_ties_go_to_the_smaller_id_in_every_block(spark):
    vector = np.random.default_rng(9).standard_normal(48).tolist()
    rows = [(i, vector, 0, "x", "y") for i in range(500)]  # one made-up vector, many times
    got = nearest.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 3, block_rows=120).sort("rank").collect()
    assert [r["vec_id"] for r in got] == [i for i in range(21) if i != 3] and len({r["score"] for r in got}) == 1


#: Two made-up archives, one of each version, with a payload that both hold and one that looks like a record.
HTTP = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s"
TRAP = b"WARC/1.0\r\n\r\n\r\nhttp://x 1 2 3 4\n"


def _arc(version: int, payloads: list[bytes]) -> bytes:
    names = {1: "URL IP-address Archive-date Content-type Archive-length",
             2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    more = " 200 - - 0 f" if version == 2 else ""
    about = f"{version} 0 test\n{names}\n".encode()
    out = f"filedesc://f 0.0.0.0 20200101000000 text/plain{more} {len(about)}\n".encode() + about + b"\n"
    for i, p in enumerate(payloads):
        block = HTTP % (len(p), p)
        out += f"http://e/{version}/{i} 192.0.2.1 2020010203040{i} text/html{more} {len(block)}\n".encode() + block + b"\n"
    return out


def test_archives_of_both_versions_become_warc(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    payloads = {1: [b"same", b"", TRAP], 2: [b"caf\xe9 \xff", b"same"]}
    with open(f"{folder}/one.arc", "wb") as file:
        file.write(_arc(1, payloads[1]))
    with open(f"{folder}/two.arc.gz", "wb") as file:
        file.write(gzip.compress(_arc(2, payloads[2])))
    archives.write_warc(archives.to_warc(archives.read_arc(spark, folder), F.col("url")), f"{folder}/warc")
    got = {r["target_uri"]: r for r in archives.read_warc(spark, f"{folder}/warc").collect()}
    assert len(got) == 5 and all(got[f"http://e/{v}/{i}"]["payload_bytes"] == len(p) for v, ps in payloads.items() for i, p in enumerate(ps))
    again = got["http://e/1/0"]
    assert (again["record_type"], again["refers_to"], again["payload"]) == ("revisit", got["http://e/2/1"]["record_id"], None)
    assert bytes(got["http://e/1/2"]["payload"]) == TRAP and bytes(got["http://e/2/0"]["payload"]) == payloads[2][0]
    assert got["http://e/1/2"]["date"] == "2020-01-02T03:04:02Z" and got["http://e/1/1"]["payload_digest"] == archives.payload_digest(b"")


def test_repeated_records_and_addresses_with_spaces(spark):
    """Made-up records: one twice, one with a space in its address, one without a number to order it by."""
    folder = tempfile.mkdtemp(prefix="archives-")
    arc = _arc(1, [b"same", b"same", b"same", b"other"]).replace(b"http://e/1/1 ", b"http://e/1/0 ").replace(b"http://e/1/3 ", b"http://e/a page ")
    with open(f"{folder}/one.arc", "wb") as file:
        file.write(arc)
    order = F.regexp_extract("url", r"1/(\d)$", 1).try_cast("long")
    archives.write_warc(archives.to_warc(archives.read_arc(spark, folder), order), f"{folder}/warc")
    got = archives.with_originals(archives.read_warc(spark, f"{folder}/warc"), "target_uri", "original").collect()
    assert sorted((r["target_uri"], r["record_type"], r["original"]) for r in got) == [
        ("http://e/1/0", "revisit", "http://e/1/2"), ("http://e/1/0", "revisit", "http://e/1/2"), ("http://e/1/2", "response", None), ("http://e/a page", "response", None)]
    assert len({r["record_id"] for r in got}) == 4


@pytest.mark.parametrize("width,spread", [(64, 0.0), (64, 0.7), (200, 0.0)])
def test_collisions_find_the_nearest_of_vectors_without_groups(width, spread):
    rng = np.random.default_rng(11)
    rows = rng.standard_normal((3000, width))
    rows *= rng.lognormal(0, spread, (3000, 1)) / np.linalg.norm(rows, axis=1, keepdims=True)
    ids, longest = np.arange(len(rows)), np.linalg.norm(rows, axis=1).max()
    at, found, _ = nearest.search_block(rows, ids, rows[:60], ids[:60], longest)
    products = rows[:60] @ rows.T
    np.fill_diagonal(products, -np.inf)
    best = np.argsort(-products, axis=1)[:, :20]
    assert np.mean([len(set(found[at == q]) & set(best[q])) / 20 for q in range(60)]) >= 0.95


def test_a_header_that_does_not_fit_its_version_fails():
    with pytest.raises(ValueError, match="version block"):
        list(archives.parse_arc(_arc(1, []) + b"http://e 1 2 0\n"))
