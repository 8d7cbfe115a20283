"""vigilqc: data-quality exception reporting on Apache Spark.

The package turns rule-tagged vendor records and the history of flagged cases into
exception details, per-rule counts, newly flagged cases and count history, and
publishes them as report sections. Around that core it combines folders of CSV
drops, parses and converts typed Pacific timestamps, and flattens XML feed
documents into ordered outlines.

Layout:
  sources/    readers for the tables, file drops, XML files and JDBC tables
  functions/  column expressions (time parsing and labels) and small per-row helpers
  operators/  DataFrame -> DataFrame transformations
  plans/      runnable jobs: read the tables, apply operators, write the outputs
  streaming/  Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
