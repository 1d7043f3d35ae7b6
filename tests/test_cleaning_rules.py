"""Table-driven cases for each cleaning rule, in both the current and the literal form."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geowrangle.functions import cleaning as c
from geowrangle.operators import tags as tg

PHONES = [
    ("0621 1234567", "(+49) 621 1234567", "(+49) 621 34567"),
    ("49 621 1234567", "(+49) 621 1234567", "(+49) 621 1234567"),
    ("0049 621 1234567", "(+49) 621 1234567", "(+49) 049 11234567"),
    ("+49 621 1234567", "(+49) 621 1234567", "(+49) 621 1234567"),
    ("0621/1234567", "(+49) 621 1234567", "(+49) 621 34567"),
    ("+33 1 23456789", "+33 1 23456789", "(+49) 123 456789"),
    ("none", "none", None),
    ("(+49) 621 34567", "(+49) 621 34567", "(+49) 621 34567"),
    ("00490621 123", "(+49) 621 123", "(+49) 049 21123"),
    ("0621", "0621", "(+49) 621 "),
    ("12", "12", "(+49)  "),
]


@pytest.mark.parametrize("raw,current,literal", PHONES)
def test_phone_rules(spark, raw, current, literal):
    row = spark.createDataFrame([(raw,)], "v string").select(
        c.normalize_phone("v").alias("a"), c.normalize_phone_literal("v").alias("b")
    ).first()
    assert row["a"] == current
    assert row["b"] == literal


def test_phone_rule_is_idempotent(spark):
    df = spark.createDataFrame([(p[0],) for p in PHONES], "v string")
    once = df.select(c.normalize_phone("v").alias("v"))
    twice = once.select(c.normalize_phone("v").alias("v"))
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("k,tag_type,key", [
    ("amenity", "regular", "amenity"), ("addr:postcode", "addr", "postcode"),
    ("addr:street:name", "addr", "street:name"), (":odd", "", "odd"), ("name:de:1999", "name", "de:1999"),
])
def test_split_key(spark, k, tag_type, key):
    t, k2 = c.split_key("k")
    row = spark.createDataFrame([(k,)], "k string").select(t.alias("t"), k2.alias("k")).first()
    assert (row["t"], row["k"]) == (tag_type, key)


@pytest.mark.parametrize("text,value", [
    (" 51.2 ", 51.2), ("bad", None), ("", None), ("NaN", None), ("51,2", None), ("1e400", None), ("-", None),
    ("-8.5", -8.5), ("7", 7.0),
])
def test_parse_decimal(spark, text, value):
    assert spark.createDataFrame([(text,)], "v string").select(c.parse_decimal("v")).first()[0] == value


# Made-up name mapping for the test.
FIXES = [("Grimminger", "Grimminger Bäckerei"), ("Görtz", "Bäckerei Görtz"), ("Penny Markt", "Penny")]

CLEAN_CASES = [
    ("amenity", "cafe", "regular", "amenity", "cafe", "cafe"),
    ("addr:postcode", "01067", "addr", "postcode", "01067", "01067"),
    ("name", "Penny Markt", "regular", "name", "Penny", "Penny"),
    ("operator", "Penny Markt", "regular", "operator", "Penny", "Penny"),
    ("name", "Grimminger", "regular", "name", "", "Grimminger Bäckerei"),
    ("name", "Görtz", "regular", "name", "Görtz", "Bäckerei Görtz"),
    ("name", "St. Anna", "regular", "name", None, "St. Anna"),
    ("a.b", "x", "regular", "a.b", "x", None),
    ("phone", "0621 1234567", "regular", "phone", "(+49) 621 34567", "(+49) 621 1234567"),
    ("phone", "+49 621 1234567", "regular", "phone", None, "(+49) 621 1234567"),
    ("phone", "none", "regular", "phone", "", "none"),
    ("contact:phone", "0621 1234567", "contact", "phone", "0621 1234567", "0621 1234567"),
    ("opening_hours", "0:00-24:00", "regular", "opening_hours", "24/7", "24/7"),
    ("opening_hours", "24/7", "regular", "opening_hours", None, "24/7"),
    ("opening_hours", "Mo-Fr 08:00-18:00", "regular", "opening_hours", "", "Mo-Fr 08:00-18:00"),
]


def test_clean_tags_both_presets(spark, tmp_path):
    rows = [(i, k, v) for i, (k, v, *_rest) in enumerate(CLEAN_CASES)]
    tags = spark.createDataFrame(rows, "id bigint, k string, v string")
    fixes_path = str(tmp_path / "fixes")
    spark.createDataFrame(FIXES, "old_value string, new_value string").coalesce(1).write.parquet(fixes_path)
    fixes = spark.read.parquet(fixes_path)
    current = {r["id"]: r for r in tg.clean_tags(tags, fixes.select("old_value", "new_value")).collect()}
    literal = {r["id"]: r for r in tg.clean_tags_literal(
        tags, fixes.select("old_value", "new_value", "_metadata.file_path", "_metadata.row_index")).collect()}
    for i, (_k, _v, tag_type, key, lit, cur) in enumerate(CLEAN_CASES):
        if cur is None:
            assert i not in current
        else:
            assert (current[i]["type"], current[i]["key"], current[i]["value"]) == (tag_type, key, cur)
        if lit is None:
            assert i not in literal
        else:
            assert (literal[i]["type"], literal[i]["key"], literal[i]["value"]) == (tag_type, key, lit)


def test_cleaning_plan_has_no_python_udf(spark, tmp_path):
    tags = spark.createDataFrame([(1, "phone", "0621 1234567")], "id bigint, k string, v string")
    spark.createDataFrame(FIXES, "old_value string, new_value string").write.parquet(f"{tmp_path}/fixes")
    fixes = spark.read.parquet(f"{tmp_path}/fixes")  # Spark knows a file's size
    plan = tg.clean_tags(tags, fixes)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_current_cleaning_is_idempotent(spark):
    tags = spark.createDataFrame([(i, k, v) for i, (k, v, *_r) in enumerate(CLEAN_CASES)], "id bigint, k string, v string")
    fixes = spark.createDataFrame([("Penny Markt", "Penny")], "old_value string, new_value string")
    once = tg.clean_tags(tags, fixes).select("id", "k", F.col("value").alias("v"))
    twice = tg.clean_tags(once, fixes).select("id", "k", F.col("value").alias("v"))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_names_mapped_to_a_category_count(spark, tmp_path):
    from geowrangle.plans import analytics
    # Made-up nodes: one is a cafe only after cleaning, and one stopped being a cafe in its newest version.
    rows = [(1, "1", [("name", "Kaffeehaus"), ("wheelchair", "yes"), ("note", "x")]), (2, "1", [("amenity", "cafe"), ("wheelchair", "no")]),
            (2, "2", [("note", "closed")]), (3, "1", None)]
    nodes = spark.createDataFrame([(i, "1", "1", "u", 1, v, 1, "2020", tags) for i, v, tags in rows],
                                  "id long, lat string, lon string, user string, uid long, version string, changeset long, timestamp string, "
                                  "tags array<struct<k:string,v:string>>")
    nodes.write.parquet(f"{tmp_path}/map_nodes.parquet")
    spark.createDataFrame([("Kaffeehaus", "cafe")], "old_value string, new_value string").write.parquet(f"{tmp_path}/name_fixes.parquet")
    assert [tuple(r) for r in analytics.cafe_wheelchair(spark, str(tmp_path)).collect()] == [("yes", 1)]
