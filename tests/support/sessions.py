"""Spark sessions with isolated configuration, for work that runs concurrently with other tests."""

from pyspark.sql import SparkSession

from chaindesk.operators.sizing import MAX_GROUP_ROWS, MAX_PAIRED_ROWS

# Prevent AQE from coalescing the small partitions that a skewed group is split into.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
FORCE_SKEW_CONF = {MAX_GROUP_ROWS: "1", MAX_PAIRED_ROWS: "1", **NO_COALESCE_CONF}


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
