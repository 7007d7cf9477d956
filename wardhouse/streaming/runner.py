"""Helpers for running batch jobs on streaming micro-batches."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wardhouse.feeds import Feed
from wardhouse.operators.joins import union_all
from wardhouse.plans.cleaning import RawRows
from wardhouse.sources.folder import Folder
from wardhouse.sources.raw import RawTables
from wardhouse.sources.store import TableStore, Transaction
from wardhouse.streaming.sizing import create_batch_session, tune_shuffle_partitions

EVERY_MINUTE = "1 minute"


def start(
    stream_df: DataFrame,
    output_dir: Folder,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` per micro-batch and checkpoints under `output_dir`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", output_dir / f"checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_job(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    job: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Apply `job` exactly once to the new or updated rows in each micro-batch of `stream_df`.

    Spark replays a batch if the query stopped before committing it to the checkpoint. The batch
    ID is stored in the same transaction as the job's writes, which makes replays idempotent.

    The job runs in a session from `create_batch_session`, with shuffle partitions tuned for the
    batch. If it also shuffles stored tables, it should pass them to `tune_shuffle_partitions`.
    """
    store = store.in_session(create_batch_session(store.spark))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as transaction:
            # Materialize replayed batches too: Spark must compute the whole batch to commit its state.
            materialized_df = transaction.scratch.materialize(batch_df)
            if batch_id > transaction.marks.get(name, -1):
                tune_shuffle_partitions(materialized_df)
                job(transaction, materialized_df)
                transaction.mark(name, batch_id)

    return start(
        stream_df, store.folder, name, process_batch, interval, output_mode="update"
    )


def read_combined_stream(raw_tables: RawTables, feeds: Iterable[Feed]) -> DataFrame:
    """Union several raw tables into one stream so they share a checkpoint and advance together."""
    return union_all(
        raw_tables.stream(feed).withColumn("feed", lit(feed.name)) for feed in feeds
    )


def split_by_feed(batch_df: DataFrame, feeds: Iterable[Feed]) -> RawRows:
    """Split a micro-batch from `read_combined_stream` into one DataFrame per feed."""
    return {
        feed: feed.raw_table.conform(batch_df.filter(col("feed") == feed.name))
        for feed in feeds
    }


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
