"""The place directory, opening times, map tiles and node history against SQL and plain Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geowrangle.functions.opening_times import read_week
from geowrangle.plans import edits, history, tiles
from geowrangle.sources.publish import read_published
from tests.conftest import assert_same, data_root, duck, normalized


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(history.node_history, history.NODE_HISTORY_SQL)])
def test_jobs_equal_sql(spark, job, sql, dataset):
    folder = f"{data_root()}/{dataset}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_the_history_ends_in_the_edited_table(spark, small_dir):
    states = history.node_history(spark, small_dir)
    now = edits.apply_edit_feed(spark, small_dir)
    assert normalized(states.filter("valid_to is null").select(*now.columns).collect()) == normalized(now.collect())
    assert states.filter("valid_from >= valid_to").isEmpty()
    moment = F.lit(states.agg(F.percentile_approx(F.unix_seconds("valid_from"), 0.5)).first()[0]).cast("timestamp")
    then = history.nodes_at(states, moment)
    assert then.count() == then.select("id").distinct().count() > 0


def test_opening_hours_texts():
    every = range(1, 8)
    assert sorted(read_week("24/7")) == [[d, 0, 1440] for d in every]
    assert read_week("Mo-Tu 8:00-12:00, 13:00 - 18:30; tu OFF; PH off;") == [[1, 480, 720], [1, 780, 1110]]
    assert sorted(read_week("Sa-Mo 22:00-02:00")) == [[1, 0, 120], [1, 1320, 1440], [2, 0, 120], [6, 1320, 1440], [7, 0, 120], [7, 1320, 1440]]
    assert sorted(read_week("09:00-09:00; Tu-Su off")) == [[1, 540, 1440], [2, 0, 540]]
    assert read_week("") == read_week("Mo off") == []
    assert [read_week(x) for x in ("off", "Mo", "8-18", "Mo 25:00-26:00", "Mo 24:30-25:00", "sunrise-sunset", "Mo-Fr 8:00-18:00 Sa off")] == [None] * 7


def _tile(lat: float, lon: float, n: int) -> tuple[int, int]:
    return math.floor((lon + 180) / 360 * n), math.floor((1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * n)


def test_lines_touch_the_tiles_of_all_their_points(spark):
    """Made-up lines; every tile that a fine walk along them meets is listed, and hardly any other."""
    rng, n = random.Random(5), 64
    lines = {i: [(rng.uniform(-88, 88), rng.uniform(-185, 185)) for _ in range(rng.randrange(0, 5))] for i in range(60)}
    lines |= {60: [(10.0, 20.0), (50.0, 20.0)], 61: [(10.0, 20.0), (10.0, -20.0)], 62: [(1.0, 1.0)]}
    table = spark.createDataFrame(list(lines.items()), "id long, points array<struct<lat:double,lon:double>>")
    got = sorted(map(tuple, tiles.line_tiles(table, n).select("id", "x", "y").collect()))
    want = set()
    for i, points in lines.items():
        kept = [p for p in points if -85 <= p[0] <= 85 and -180 <= p[1] < 180]
        for a, b in zip(kept[:1] + kept, kept):
            want |= {(i, *_tile(a[0] + (b[0] - a[0]) * t / 20_000, a[1] + (b[1] - a[1]) * t / 20_000, n)) for t in range(20_001)}
    assert len(got) == len(set(got)) and want <= set(got) and len(set(got) - want) <= 3
