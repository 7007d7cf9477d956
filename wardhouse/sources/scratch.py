"""Temporary folders that are shared by all executors and survive executor loss."""

import atexit
import tempfile
from contextlib import suppress
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.folder import Folder
from wardhouse.sources.parquet import create_table_writer

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Scratch:
    """A temporary folder on the cluster's shared storage.

    It is removed when its `with` block ends, or otherwise at process exit.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._shared = Folder(spark, _get_shared_location(spark))
        self._name = f"wardhouse-{purpose}-{uuid4().hex}"
        self.location = self._shared / self._name
        atexit.register(self._remove)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back to truncate lineage and get size statistics."""
        path = f"{self.location}/{uuid4().hex}"
        create_table_writer(df).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        atexit.unregister(self._remove)
        self._remove()

    def _remove(self) -> None:
        # The JVM may have already stopped during interpreter shutdown.
        with suppress(Py4JError, ConnectionError):
            self._shared.remove(self._name)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return the location of a new `Scratch` folder that is kept until process exit."""
    return Scratch(spark, purpose).location


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` in a `Scratch` folder that is kept until process exit."""
    return Scratch(df.sparkSession, purpose).materialize(df)


def _get_shared_location(spark: SparkSession) -> str:
    sc = spark.sparkContext
    location = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if location:
        return location
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardhouse-"))
    return sc.getCheckpointDir()
