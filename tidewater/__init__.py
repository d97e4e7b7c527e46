"""tidewater: ranking, graph, set-similarity and streaming jobs as Spark DataFrame plans.

Subpackages
-----------
functions   Column expressions (strict number parsing, XML attributes, text, sets).
sources     Readers for dumps, delimited catalogues, numbered text and keyed logs.
sinks       Writers for keyed tables, wide-column cells, quarantine tables and keyed records.
operators   DataFrame operators: top-k, skew-aware joins, graphs, components, similarity.
streaming   Structured Streaming sources, stateful aggregates and upsert sinks.
plans       End-to-end jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
