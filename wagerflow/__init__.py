"""wagerflow: betting-event analytics on Apache Spark.

Ingests JSON bet events from streams and export files into a day-partitioned
landing table, reports on trailing windows and a semantic layer of measures,
runs daily snapshots and data-quality checks with alerts, and answers tables of
questions from a retrieval index plus recent betting facts.

Subpackages:

- ``functions``: column-level helpers (UTC time, strict JSON, vectors, text, models)
- ``operators``: DataFrame -> DataFrame building blocks
- ``sources``: reading and writing the tables
- ``plans``: whole jobs over a folder of tables, one function per job
- ``streaming``: Structured Streaming versions of ingest, reports and answers
"""

__version__ = "0.1.0"
