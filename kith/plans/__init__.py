"""Named queries over a folder of tables, each a function of ``(spark, root)``.

``root`` is a folder holding the input tables as ``<table>.parquet``. Queries that write files put
them in a fresh folder under the session's checkpoint folder and return what they wrote.
"""
