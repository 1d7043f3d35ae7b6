"""Schemas and fixed column orders of the element tables.

The schema is declared once here and used by the readers, the shaping steps,
validation and the writers.
"""

from __future__ import annotations

from pyspark.sql import types as T

TAG = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
TAGS = T.ArrayType(TAG)
MEMBER = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("ref", T.LongType()),
    T.StructField("role", T.StringType()),
])

# Published tables: name -> ordered (column, Spark SQL type) pairs.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "nodes": [
        ("id", "bigint"), ("lat", "double"), ("lon", "double"), ("user", "string"),
        ("uid", "bigint"), ("version", "int"), ("changeset", "bigint"), ("timestamp", "string"),
    ],
    "nodes_tags": [("id", "bigint"), ("key", "string"), ("value", "string"), ("type", "string")],
    "ways": [
        ("id", "bigint"), ("user", "string"), ("uid", "bigint"), ("version", "string"),
        ("changeset", "bigint"), ("timestamp", "string"),
    ],
    "ways_tags": [("id", "bigint"), ("key", "string"), ("value", "string"), ("type", "string")],
    "ways_nodes": [("id", "bigint"), ("node_id", "bigint"), ("position", "int")],
}
TABLE_ORDER = ["nodes", "nodes_tags", "ways", "ways_tags", "ways_nodes"]

# Columns the tables declare NOT NULL, in declaration order.
NOT_NULL_COLUMNS = [
    ("nodes", "id"), ("ways", "id"),
    ("ways_tags", "id"), ("ways_tags", "key"), ("ways_tags", "value"),
    ("ways_nodes", "id"), ("ways_nodes", "node_id"), ("ways_nodes", "position"),
]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("nodes_tags", "id", "nodes", "id"),
    ("ways_tags", "id", "ways", "id"),
    ("ways_nodes", "id", "ways", "id"),
    ("ways_nodes", "node_id", "nodes", "id"),
]
