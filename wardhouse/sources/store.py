"""A Parquet table store with atomic multi-table transactions.

A job cannot overwrite the Parquet table it is reading, and a failed refresh must not expose
partial results. Every write therefore goes to a new folder, and a small versioned manifest,
written last, lists the folders of each table. A store supports a single writer at a time.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from copy import copy
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from wardhouse.schema import Table
from wardhouse.sources.folder import Folder
from wardhouse.sources.parquet import create_table_writer
from wardhouse.sources.scratch import Scratch

_MANIFESTS = "manifests"
_PLACEHOLDER_TABLE = Table("any", "table", {"unread": "int"})
# Up to this many buckets, writing one file per task and bucket is cheaper than a shuffle.
_FEW_BUCKETS = 32

# A subset of a table's bucket IDs. None means the whole table.
Buckets = frozenset[int] | None


class TableStore:
    """A folder of tables. Commits never delete or rewrite files, so readers are unaffected.

    Args:
        buckets: number of Parquet partitions a new store uses for tables with a `bucket_key`.
            A value of 1 disables bucketing.

    Attributes:
        after_commit: callbacks, keyed by name, invoked after each commit by this instance.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 1):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.buckets = buckets
        self.after_commit: dict[str, Callable[[], None]] = {}
        self._written: set[str] = set()

    def in_session(self, spark: SparkSession) -> "TableStore":
        """Return a copy of this store that runs reads and transactions in the given session."""
        store = copy(self)
        store.spark = spark
        return store

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and return the stored rows."""
        with self.transaction() as transaction:
            return transaction.replace(table, df)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits on exit. Nothing is committed if the block raises."""
        transaction = Transaction(self)
        try:
            yield transaction
            if transaction.changed:
                with transaction.around_commit:
                    self._publish(transaction)
                for callback in list(self.after_commit.values()):
                    callback()
        finally:
            transaction.scratch.discard()

    def remove_outdated(self) -> None:
        """Delete folders written by this instance that the latest version does not reference.

        Call this only between transactions, when older versions have no active readers.
        """
        referenced = [
            name
            for entry in self.snapshot().tables.values()
            for name in entry["folders"]
        ]
        for name in self._written.difference(referenced):
            self.folder.remove(name)
            self._written.remove(name)

    def write_folders(
        self,
        table: Table,
        df: DataFrame,
        bucket_col: Column | None,
        rebalance: bool = True,
    ) -> list[str]:
        """Write `df` to a new folder, partitioned by `bucket_col` if given.

        If `rebalance` is set, rows are shuffled by bucket first. Otherwise each task may write to
        every bucket.
        """
        name = f"{table.path}/{uuid4().hex}"
        df = table.conform(df)
        if bucket_col is None:
            create_table_writer(df).parquet(self.folder / name)
            folders = [name]
        else:
            bucketed_df = df.withColumn("bucket", bucket_col)
            if rebalance:
                bucketed_df = bucketed_df.hint("rebalance", "bucket")
            create_table_writer(bucketed_df).partitionBy("bucket").parquet(
                self.folder / name
            )
            folders = [
                f"{name}/{partition}"
                for partition in self.folder.matches(f"{name}/bucket=*")
            ]
        self._written.update(folders)
        return folders

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(
            *[self.folder / name for name in folders]
        )

    def _publish(self, transaction: "Transaction") -> None:
        if self.snapshot().version != transaction.version:
            raise FileExistsError(
                f"another job has written to {self.folder.location} meanwhile"
            )
        manifest_path = f"{_MANIFESTS}/{transaction.version + 1:012d}.json"
        manifest = {"tables": transaction.tables, "marks": transaction.marks}
        self.folder.create_text(manifest_path, json.dumps(manifest, indent=1))


class Snapshot:
    """A single version of all tables in a store, with the job metadata committed in `marks`."""

    def __init__(self, store: TableStore):
        self._store = store
        self.spark = store.spark
        latest = store.folder.last_match(f"{_MANIFESTS}/*.json")
        manifest = (
            json.loads(store.folder.read_text(f"{_MANIFESTS}/{latest}"))
            if latest
            else {}
        )
        self.version = int(latest.removesuffix(".json")) if latest else 0
        self.tables: dict[str, dict] = manifest.get("tables", {})
        self.marks: dict[str, int | str] = manifest.get("marks", {})

    def was_written(self, table: Table) -> bool:
        return bool(self._folders(table))

    def read(self, table: Table, buckets: Buckets = None) -> DataFrame:
        """Read the table, or only the given `buckets`. An unwritten table reads as empty."""
        folders = [
            name for name in self._folders(table) if _is_in_buckets(name, buckets)
        ]
        return self._store.read_folders(table, folders)

    def _folders(self, table: Table) -> list[str]:
        entry = self.tables.get(table.path)
        if entry is None:
            return []
        if entry["columns"] != table.ddl:
            raise ValueError(
                f"{table.path} is stored as ({entry['columns']}), not ({table.ddl})"
            )
        return entry["folders"]


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Different tables can be written in parallel.

    `scratch` holds intermediate data and is deleted when the transaction ends.
    """

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.scratch = Scratch(store.spark, "transaction")
        self.changed = False
        self.around_commit: AbstractContextManager = nullcontext()
        self._buckets = self.marks.get("buckets", 1 if self.version else store.buckets)
        if self._buckets > 1:
            self.marks["buckets"] = self._buckets
        self._new_folders: list[str] = []

    @property
    def gathers_buckets(self) -> bool:
        """Whether bucketed tables are shuffled by bucket before they are written."""
        return self._buckets > _FEW_BUCKETS

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if table.path not in self.tables:
            self._point(table, [])

    def buckets_of(self, table: Table, keys_df: DataFrame) -> Buckets:
        """Return the IDs of the buckets that the `bucket_key` values in `keys_df` hash to."""
        bucket_col = self._bucket(table)
        if bucket_col is None or not self.was_written(table):
            return None
        return frozenset(
            bucket_id
            for (bucket_id,) in keys_df.select(bucket_col).distinct().collect()
        )

    def replace(
        self, table: Table, df: DataFrame, buckets: Buckets = None
    ) -> DataFrame:
        """Overwrite the table, or only the given `buckets`, and return the written rows."""
        bucket_col = self._bucket(table)
        retained_folders = []
        if buckets is not None:
            df = df.filter(bucket_col.isin(sorted(buckets)))
            retained_folders = [
                name
                for name in self._folders(table)
                if not _is_in_buckets(name, buckets)
            ]
        self._point(table, retained_folders + self._write(table, df, bucket_col))
        return self.read(table, buckets)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to an unbucketed table and return only the appended rows as stored."""
        new_folders = self._write(table, df, None)
        self._point(table, self._folders(table) + new_folders)
        return self._store.read_folders(table, new_folders)

    def rows_written(self) -> int:
        """Count the rows written by this transaction, using the Parquet footers."""
        return self._store.read_folders(_PLACEHOLDER_TABLE, self._new_folders).count()

    def _bucket(self, table: Table) -> Column | None:
        if not table.bucket_key or self._buckets == 1:
            return None
        return pmod(xxhash64(table.bucket_key), lit(self._buckets))

    def _write(
        self, table: Table, df: DataFrame, bucket_col: Column | None
    ) -> list[str]:
        folders = self._store.write_folders(table, df, bucket_col, self.gathers_buckets)
        self._new_folders.extend(folders)
        return folders

    def mark(self, name: str, value: int | str) -> None:
        """Record metadata, such as a stream's last batch ID, to commit along with the writes."""
        self.marks[name] = value
        self.changed = True

    def _point(self, table: Table, folders: list[str]) -> None:
        self.tables[table.path] = {"columns": table.ddl, "folders": folders}
        self.changed = True


def _is_in_buckets(folder: str, buckets: Buckets) -> bool:
    return buckets is None or int(folder.rpartition("=")[2]) in buckets
