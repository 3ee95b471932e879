"""kith: social-graph friend recommendation, corpus word counts and run-time analysis on Spark.

Every operator is a function from DataFrame to DataFrame built from Spark SQL expressions, so
Catalyst plans, prunes and pipelines the whole job. Subpackages:

- ``functions``: column expressions (id parsing, tokenizers, byte decoding).
- ``sources``: table readers, adjacency parsing, corpus scanning and the text sinks.
- ``operators``: graph, text and run-log operators.
- ``plans``: named queries over a folder of tables, each a function of ``(spark, root)``.
- ``streaming``: Structured Streaming jobs that keep result tables current.
"""

__version__ = "0.1.0"
