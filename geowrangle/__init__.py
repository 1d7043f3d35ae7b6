"""geowrangle: OpenStreetMap-style element data prepared and analysed with Spark.

The package turns raw map elements (nodes, ways, relations, an XML extract and a
feed of later edits) into five relational tables, cleans their tags, reports
integrity problems and answers questions about contributors, tags, amenities and
accessibility. Every step is a DataFrame transformation planned by Catalyst.

Layout:

* ``functions``: column expressions for the cleaning and parsing rules.
* ``sources``: readers and writers (Parquet tables, XML, CSV, publishing).
* ``operators``: DataFrame -> DataFrame building blocks.
* ``plans``: complete jobs taking ``(spark, data_dir)``.
* ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
