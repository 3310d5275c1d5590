"""A Spark session with the settings the jobs are tuned for.

The jobs do not depend on these for correctness (time handling is UTC by
construction, and writers set what they need), but they run best with them:

- adaptive execution, so shuffle partitions are coalesced or split at run
  time and a skewed join key (a hot game or account) is split across tasks;
- Arrow for the pandas-backed steps (model calls, the k-NN kernel);
- INT64 microsecond timestamps in Parquet, which carry min/max statistics;
- UTC as the session zone, so displayed times match the stored ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "wagerflow", master: str | None = None, **overrides: str) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` plus ``overrides``.

    Keys in ``overrides`` use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="4000"``. Set ``spark.checkpoint.dir`` on
    a cluster: jobs that write without an explicit path write there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update({key.replace("_", "."): value for key, value in overrides.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
