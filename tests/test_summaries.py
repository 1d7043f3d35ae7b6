"""Answers from merged summaries against exact ones on the test tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from geowrangle.plans import elements, summaries


def test_shared_editors_are_close_to_the_exact_numbers(spark, sf_dir):
    editors = defaultdict(set)
    for r in elements.shape_nodes(spark, sf_dir).collect():
        if None not in (r["lat"], r["lon"], r["uid"]):
            editors[int(r["lat"] * 10 // 1), int(r["lon"] * 10 // 1)].add(r["uid"])
    want = {(*a, *b): (len(editors[a] & editors[b]), len(editors[a] - editors[b]), len(editors[b] - editors[a]))
            for a in editors for b in editors if a < b and abs(a[0] - b[0]) < 2 and abs(a[1] - b[1]) < 2}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in summaries.editors_shared_by_regions(spark, sf_dir).collect()}
    assert set(got) == set(want) and len(want) > 1
    for pair, numbers in want.items():
        assert got[pair] == pytest.approx(numbers, abs=0.03 * sum(numbers))
