"""Audits of raw tags, run before any cleaning and changing nothing.

All four audits come out of one pass over the raw tags: each tag is projected
to the audit rows it produces, and a single aggregate makes the postcode audit
distinct while the other audits keep their repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geowrangle.functions.cleaning import ROUND_THE_CLOCK, normalize_phone_literal
from geowrangle.operators.tags import HOURS_KEY, PHONE_KEYS

POSTCODE_KEY = "addr:postcode"
AUDIT_COLUMNS = ["audit", "kind", "id", "k", "v", "preview"]


def _row(audit: str, kind: Column, id_: Column, k: Column, v: Column, preview: Column) -> Column:
    return F.struct(
        F.lit(audit).alias("audit"), kind.cast("string").alias("kind"), id_.cast("bigint").alias("id"),
        k.cast("string").alias("k"), v.cast("string").alias("v"), preview.cast("string").alias("preview"),
    )


def audit_rows(raw_tags: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """All audit rows from raw tags ``(kind, id, k, v)`` with non-null ``v``.

    * names: any kind, ``v`` equals a mapped old name; preview is the new name.
    * phones: node phone/fax tags; preview is the original formatting rule.
    * postcodes: distinct node ``addr:postcode`` values (only ``v`` is set).
    * opening_hours: node tags the cleaning would set to 24/7 (id and v).
    """
    fixes = name_fixes.groupBy("old_value").agg(F.min("new_value").alias("_fix")).withColumnRenamed("old_value", "_old")
    tags = raw_tags.filter(F.col("v").isNotNull()).join(fixes, F.col("v") == F.col("_old"), "left")
    kind, id_, k, v, none = F.col("kind"), F.col("id"), F.col("k"), F.col("v"), F.lit(None)
    is_node = kind == "node"
    rows = F.array(
        F.when(F.col("_fix").isNotNull(), _row("names", kind, id_, k, v, F.col("_fix"))),
        F.when(is_node & k.isin(*PHONE_KEYS), _row("phones", none, id_, k, v, normalize_phone_literal(v))),
        F.when(is_node & (k == POSTCODE_KEY), _row("postcodes", none, none, none, v, none)),
        F.when(is_node & (k == HOURS_KEY) & v.isin(*ROUND_THE_CLOCK), _row("opening_hours", none, id_, none, v, none)),
    )
    exploded = tags.select(F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("r")).select("r.*")
    grouped = exploded.groupBy(*AUDIT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    # Postcodes are listed once per value; every other audit keeps each tag.
    copies = F.when(F.col("audit") == "postcodes", F.lit(1)).otherwise(F.col("_n")).cast("int")
    return grouped.select(*AUDIT_COLUMNS, F.explode(F.array_repeat(F.lit(0), copies)).alias("_c")).drop("_c")
