"""tessera: batch, streaming and model-training jobs written on Spark DataFrames.

Sub-packages:

- ``sources``: file, catalog and database readers and writers.
- ``functions``: Column-level helpers (date parsing, tokenising, JSON, maps).
- ``operators``: DataFrame -> DataFrame building blocks (joins, top-N,
  aggregates, windows, keyed cell tables, text and model training).
- ``streaming``: Structured Streaming sources, windowed and stateful
  operators and exactly-once sinks.
- ``plans``: complete jobs over the estate's tables, each a function of
  ``(spark, data_dir)`` that returns a DataFrame.
"""

__version__ = "0.1.0"
