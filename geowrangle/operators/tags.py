"""Tag rows: unnesting, the individual rules and the cleaning chain.

Tags are entity-attribute-value rows ``(kind, id, k, v)``. Every rule is a
native expression; the only join is against the name mapping, which is
broadcast after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geowrangle.functions.cleaning import (
    ALWAYS_OPEN,
    ROUND_THE_CLOCK,
    has_problem_chars,
    normalize_phone,
    normalize_phone_literal,
    split_key,
)

PHONE_KEYS = ("phone", "fax")
HOURS_KEY = "opening_hours"


def explode_tags(elements: DataFrame, kind: str | None = None, keep_null: bool = False) -> DataFrame:
    """One row per tag: ``[kind,] id, k, v``, repeats kept, document order lost.

    Tags whose ``k`` or ``v`` is null are dropped unless ``keep_null``.
    """
    cols = [F.lit(kind).alias("kind")] if kind else []
    rows = elements.select(*cols, "id", F.explode("tags").alias("t"))
    rows = rows.select(*([F.col("kind")] if kind else []), "id", F.col("t.k").alias("k"), F.col("t.v").alias("v"))
    if keep_null:
        return rows
    return rows.filter(F.col("k").isNotNull() & F.col("v").isNotNull())


def drop_problem_values(tags: DataFrame) -> DataFrame:
    """Keep tags whose value has no problem character (the original filter)."""
    return tags.filter(~has_problem_chars("v"))


def drop_problem_keys(tags: DataFrame) -> DataFrame:
    """Keep tags whose key has no problem character."""
    return tags.filter(~has_problem_chars("k"))


def _fixes_lookup(name_fixes: DataFrame) -> DataFrame:
    # One mapping row per old value.
    fixes = name_fixes.groupBy("old_value").agg(F.min("new_value").alias("_fix"))
    return fixes.withColumnRenamed("old_value", "_old")


def with_name_fix(tags: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """Add ``_fix``: the canonical name when ``v`` equals a mapped old value."""
    return tags.join(_fixes_lookup(name_fixes), F.col("v") == F.col("_old"), "left").drop("_old")


def canonicalize_names(tags: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """``value`` = the canonical name for an exactly matching value, else ``v``."""
    fixed = with_name_fix(tags, name_fixes)
    return fixed.withColumn("value", F.coalesce(F.col("_fix"), F.col("v"))).drop("_fix")


def clean_tags(tags: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """The cleaning chain on candidate tags ``(…, id, k, v)``.

    Drops tags whose key has a problem character, then sets ``value`` by the
    first rule that applies to the raw ``k`` and ``v``: round-the-clock opening
    hours become 24/7, phone and fax numbers are normalised, mapped business
    names are canonicalised, anything else is kept. Adds ``rule`` (hours,
    phone, name or null), ``type`` and ``key``.
    """
    cand = with_name_fix(drop_problem_keys(tags), name_fixes)
    k, v = F.col("k"), F.col("v")
    is_hours = (k == HOURS_KEY) & v.isin(*ROUND_THE_CLOCK)
    is_phone = k.isin(*PHONE_KEYS)
    is_name = F.col("_fix").isNotNull()
    rule = (
        F.when(is_hours, F.lit("hours"))
        .when(is_phone, F.lit("phone"))
        .when(is_name, F.lit("name"))
    )
    value = (
        F.when(is_hours, F.lit(ALWAYS_OPEN))
        .when(is_phone, normalize_phone(v))
        .when(is_name, F.col("_fix"))
        .otherwise(v)
    )
    tag_type, key = split_key(k)
    return cand.select("*", rule.alias("rule"), value.alias("value"), tag_type.alias("type"), key.alias("key")).drop("_fix")


def clean_tags_literal(tags: DataFrame, name_fixes_positioned: DataFrame) -> DataFrame:
    """The original cleaning chain, reproduced value for value.

    It filters on the *value*, returns null for every opening-hours value it
    does not rewrite, slices phone digits with the old rule, and applies the
    name mapping as a sequence of assignments: only the last stored mapping
    row survives, other mapped names become null, and names with non-ASCII
    characters never match. Nulls become empty strings.
    """
    mapping = name_fixes_positioned.select(
        F.col("old_value").alias("_old"),
        F.col("new_value"),
        F.struct(F.col("file_path"), F.col("row_index")).alias("_pos"),
    )
    # The mapping row stored last: only its assignment survives.
    last = mapping.agg(F.max_by(F.struct("_old", "new_value"), "_pos").alias("_last")).select(
        F.col("_last._old").alias("_last_old"), F.col("_last.new_value").alias("_fix")
    )
    lookup = (
        mapping.filter(F.col("_old").rlike("^[\\x00-\\x7F]*$"))
        .select("_old").distinct()
        .join(F.broadcast(last), F.col("_old") == F.col("_last_old"), "left")
        .select("_old", "_fix", F.lit(True).alias("_mapped"))
    )
    cand = drop_problem_values(tags).join(lookup, F.col("v") == F.col("_old"), "left")
    k, v = F.col("k"), F.col("v")
    value = (
        F.when(k == HOURS_KEY, F.when(v.isin(*ROUND_THE_CLOCK), F.lit(ALWAYS_OPEN)))
        .when(k.isin(*PHONE_KEYS), normalize_phone_literal(v))
        .when(F.col("_mapped").isNotNull(), F.col("_fix"))
        .otherwise(v)
    )
    tag_type, key = split_key(k)
    return cand.select("id", key.alias("key"), F.coalesce(value, F.lit("")).alias("value"), tag_type.alias("type"))
