"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Streams retain every ID in state. RocksDB keeps that state on disk and checkpoints only changes.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STATE_SETTINGS_LOCK = Lock()

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with a hot key compress well, so AQE underestimates the size of a skewed partition.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    **_ROCKSDB_STATE_SETTINGS,
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every refresh runs the same few hundred stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit `master` under `spark-submit`."""
    builder = SparkSession.builder.appName("wardhouse").config(
        map={**_DEFAULT_SETTINGS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in the block, unless a state store is already configured.

    A stream copies the configuration on start, so the session's settings are restored on exit.
    """
    with _STATE_SETTINGS_LOCK:
        conf = spark.conf.getAll
        added_keys = (
            set()
            if _STATE_STORE_PROVIDER_KEY in conf
            else _ROCKSDB_STATE_SETTINGS.keys() - conf.keys()
        )
        for key in added_keys:
            spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in added_keys:
                spark.conf.unset(key)


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle.

    Results are returned in the order of `actions`. A failure is raised after all actions finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
