"""Physical-plan checks: the shapes that keep the jobs scalable."""

from __future__ import annotations

import pytest

from geowrangle.plans import analytics, edits, elements, etl, tiles
from geowrangle.sources import element_table as et


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_queries_have_no_cartesian_product(spark, sf_dir):
    for query in (analytics.cafe_opening_hours, analytics.cafe_wheelchair, analytics.restaurant_wheelchair):
        plan = _plan(query(spark, sf_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sampling_windows_are_partitioned(spark, sf_dir):
    df = etl.sample_extract_every_kth(spark, sf_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    for line in text.splitlines():
        if "Window [" in line and "row_number" in line:
            assert "file" in line and "_bucket" in line


def test_rankings_aggregate_before_the_shuffle(spark, sf_dir):
    plan = analytics.top_contributors(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    explained = analytics.top_contributors(spark, sf_dir)._jdf.queryExecution().toString()
    assert "partial_count" in explained


def test_edit_feed_scan_is_pruned(spark, sf_dir):
    explained = edits.latest_edit_per_element(spark, sf_dir)._jdf.queryExecution().toString()
    scan = [line for line in explained.splitlines() if "ReadSchema" in line and "edit_feed" in line]
    assert scan and all("tags" not in line and "refs" not in line for line in scan)


@pytest.mark.parametrize("query", [analytics.count_nodes, analytics.count_ways, analytics.count_unique_users, analytics.count_contributions,
                                   analytics.top_contributors, elements.shape_nodes, elements.shape_ways, elements.shape_way_nodes])
def test_lists_that_are_not_needed_are_not_read(spark, sf_dir, query):
    scans = [line for line in query(spark, sf_dir)._jdf.queryExecution().toString().splitlines() if "ReadSchema" in line]
    assert scans and all("tags" not in line for line in scans)
    assert query is elements.shape_way_nodes or all("refs" not in line for line in scans)


def test_current_rows_are_limited_before_the_shuffle(spark, sf_dir):
    explained = elements.shape_nodes(spark, sf_dir)._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in explained


@pytest.mark.parametrize("query", [analytics.top_amenities, analytics.top_names, analytics.top_postal_codes, analytics.opening_hours_counts,
                                   analytics.top_maxspeeds, analytics.cafe_opening_hours, analytics.cafe_wheelchair, analytics.restaurant_wheelchair])
def test_only_wanted_tags_are_shuffled(spark, sf_dir, query):
    lines = _plan(query(spark, sf_dir)).splitlines()
    shuffle = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(id" in line)
    assert "filter(tags" in "".join(lines[shuffle:])


def test_the_report_finds_current_elements_once(spark, sf_dir):
    plan = _plan(analytics.analysis_report(spark, sf_dir))
    assert "Window" not in plan and "FileScan" not in "".join(line for line in plan.splitlines() if "map_" in line)


def test_elements_are_copied_for_their_tiles_after_the_shuffle(spark, small_dir, monkeypatch):
    monkeypatch.setattr(tiles, "publish_results", lambda spark, tables, *_: tables)
    plan = _plan(tiles.map_tiles(spark, small_dir))
    assert plan.index("Generate inline(tiles") < plan.index("Exchange")


def test_edits_are_folded_into_new_tables_with_one_shuffle_of_the_elements(spark, small_dir, tmp_path, monkeypatch):
    merge, plans = et._merge, []
    monkeypatch.setattr(et, "_merge", lambda *args, **named: plans.append(_plan(merge(*args, **named))) or merge(*args, **named))
    result = _plan(edits.refresh_published_tables(spark, small_dir, str(tmp_path / "published")))
    # One shuffle for the elements and one for their edits.
    assert [plan.count("Exchange hashpartitioning(id") for plan in plans[:2]] == [2, 2]
    assert all(plan.count("Exchange") == 2 for plan in plans[:2])
    # Published rows are counted, but not looked up to find what changed.
    assert "LeftSemi" not in result


def test_written_documents_are_parsed_once(spark, small_dir):
    assert "Scan text" not in _plan(etl.write_extract_xml(spark, small_dir))
