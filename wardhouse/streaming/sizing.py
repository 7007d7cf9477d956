"""Partition tuning that keeps tasks small as micro-batches grow.

Spark sizes tasks by compressed bytes and by a fixed number of shuffle partitions. In both cases,
a backlog can put many millions of rows into a single task's sort or hash table.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.parquet import ROWS_PER_FILE

ROWS_PER_PARTITION = 2 * ROWS_PER_FILE

_SMALL_TASK_SETTINGS = {
    # Each file counts as at least a quarter of an input partition, regardless of compression ratio.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "4m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def create_batch_session(spark: SparkSession) -> SparkSession:
    """Clone the session for one stream's batch jobs and configure it to use small partitions."""
    # `newSession` would lose runtime configuration, such as the time zone or the shared folder.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in _SMALL_TASK_SETTINGS.items():
        session.conf.set(key, value)
    return session


def tune_shuffle_partitions(*tables: DataFrame) -> None:
    """Set the initial partition count for subsequent shuffles from the total row count of `tables`.

    The tables should belong to a session from `create_batch_session`. This calls `count()` on
    each one, so pass materialized tables.
    """
    conf = tables[0].sparkSession.conf
    required_partitions = ceil(sum(df.count() for df in tables) / ROWS_PER_PARTITION)
    num_partitions = max(
        required_partitions, int(conf.get("spark.sql.shuffle.partitions"))
    )
    conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", num_partitions
    )
