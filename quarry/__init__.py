"""Spark-native building blocks for a retail warehouse and the runs that feed it.

The library is organised by what the code touches:

* ``quarry.sources`` reads the raw feeds, exported logs, API records and build
  artifacts with declared schemas, and writes tables, CSV and NDJSON.
* ``quarry.functions`` holds column expressions (entity names, status mapping,
  timestamp parsing, formatting) that stay inside Spark's code generation.
* ``quarry.operators`` holds DataFrame-to-DataFrame operators: staging, type-2
  dimensions, facts, data checks, run-log processing, run, workflow, job and
  resource analytics, lineage graphs and worksheet clean-up.
* ``quarry.plans`` composes operators into named analyses over a folder of
  tables, one function per analysis taking ``(spark, data_dir)``.
* ``quarry.streaming`` runs the incremental versions with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
