"""Ledger of consumed files, used for exactly-once processing of raw rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_micros

from wardhouse.operators.joins import lookup_join
from wardhouse.plans.cleaning import RawRows
from wardhouse.plans.monitoring import deliveries, filter_unconsumed_rows
from wardhouse.session import run_in_parallel
from wardhouse.sources.store import Snapshot, TableStore, Transaction
from wardhouse.tables import CONSUMED_FILES, RETRACTED_FILES

BatchJob = Callable[[Transaction, RawRows], object]


def outstanding(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """Return the raw rows that are neither consumed nor retracted. Requires a `feed` column."""
    unconsumed = filter_unconsumed_rows(rows, snapshot.read(CONSUMED_FILES))
    return lookup_join(
        unconsumed,
        snapshot.read(RETRACTED_FILES),
        list(RETRACTED_FILES.columns),
        "left_anti",
    )


def materialize_outstanding(transaction: Transaction, rows: DataFrame) -> DataFrame:
    """Materialize the `outstanding` rows for the duration of the transaction.

    The ledger is checked at file level first. Raw rows are joined to it only for the `load_ts`
    range where pending files overlap with consumed or retracted ones, which is usually empty.
    """
    rows = transaction.scratch.materialize(rows)
    files = rows.select("feed", "source_file", "load_ts").distinct()
    consumed = files.join(transaction.read(CONSUMED_FILES), files.columns, "semi")
    retracted = files.join(
        transaction.read(RETRACTED_FILES), ["feed", "source_file"], "semi"
    )
    load_ts = unix_micros("load_ts")
    processed_count, max_processed_ts = (
        consumed.unionByName(retracted).agg(count("*"), F.max(load_ts)).first()
    )
    if not processed_count:
        return rows
    (min_pending_ts,) = outstanding(transaction, files).agg(F.min(load_ts)).first()
    is_later = (load_ts > max_processed_ts).eqNullSafe(True)
    is_earlier = (load_ts < min_pending_ts).eqNullSafe(True)
    pending_in_overlap = outstanding(transaction, rows.filter(~is_earlier & ~is_later))
    return transaction.scratch.materialize(
        rows.filter(is_later).unionByName(pending_in_overlap)
    )


def get_pending_rows(snapshot: Snapshot, raw: RawRows) -> RawRows:
    """Return the rows the next run would process, without marking them as consumed."""
    return {
        feed: outstanding(snapshot, df.withColumn("feed", lit(feed.name))).drop("feed")
        for feed, df in raw.items()
    }


def process_pending_rows(store: TableStore, raw: RawRows, job: BatchJob) -> bool:
    """Run `job` on the feeds that have pending rows and return whether there were any.

    The file listing of `raw` and the ledger are both fixed at the start of the run, so every step
    of the job sees the same rows.
    """
    with store.transaction() as transaction:
        batch = raw
        if transaction.was_written(CONSUMED_FILES):
            pending_dfs = get_pending_rows(transaction, raw).values()
            materialize_tasks = [
                partial(transaction.scratch.materialize, df) for df in pending_dfs
            ]
            batch = dict(zip(raw, run_in_parallel(store.spark, materialize_tasks)))
            empty_flags = run_in_parallel(
                store.spark, [df.isEmpty for df in batch.values()]
            )
            batch = {
                feed: batch[feed]
                for feed, is_empty in zip(batch, empty_flags)
                if not is_empty
            }
        if batch:
            apply_and_record(transaction, batch, job)
    return bool(batch)


def apply_and_record(transaction: Transaction, batch: RawRows, job: BatchJob) -> None:
    """Run `job` on pending rows and mark their source files as consumed.

    The ledger is written in parallel with the job, but the update takes effect only on commit,
    after all of the job's writes have succeeded.
    """
    run_in_parallel(
        transaction.spark,
        [
            lambda: job(transaction, batch),
            lambda: transaction.append(CONSUMED_FILES, deliveries(batch)),
        ],
    )
