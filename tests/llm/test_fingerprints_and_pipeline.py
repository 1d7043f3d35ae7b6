"""Fingerprints bit by bit, and the whole corpus pipeline over a small table."""

from __future__ import annotations

import random
import re

import xxhash

import corpus_pipeline
from geowrangle.llm import simhash


def test_fingerprints_equal_a_plain_majority(spark):
    """Made-up words, some of them with control characters and capitals of other alphabets."""
    rng = random.Random(1)
    texts = [None, "", " \t\n", "One", "two Words", *[rng.choice(" \n\x0b").join(rng.choices(["A", "b", "Ä", "ß\x1f", "Cc", "\x00"], k=n)) for n in (3, 4, 40, 700)]]
    want = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        runs = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        want[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    got = simhash.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["bits"] % (1 << 64) for r in got} == want


def test_the_pipeline_encodes_what_its_stages_keep(spark, small_dir):
    encoded = corpus_pipeline.run(spark, small_dir)
    rows, docs = encoded.select("doc_id", "n_tokens").collect(), spark.read.parquet(f"{small_dir}/documents.parquet")
    assert set(encoded.columns) >= {"doc_id", "ids", "n_tokens"}
    known = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert 0.3 * len(known) < len({r["doc_id"] for r in rows}) and {r["doc_id"] for r in rows} <= known and all(r["n_tokens"] > 0 for r in rows)
