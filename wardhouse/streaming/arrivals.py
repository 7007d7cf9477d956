"""Streaming deduplication by ID, regardless of how late duplicates arrive.

Spark's state store keeps each ID on disk, and a micro-batch looks up only its own IDs.
There is no watermark, so IDs are never evicted. The state is saved with the stream's checkpoint
and survives executor loss.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from wardhouse.feeds import Feed
from wardhouse.operators.joins import union_all
from wardhouse.plans.cleaning import validate
from wardhouse.session import state_on_disk
from wardhouse.sources.raw import RawTables
from wardhouse.sources.store import TableStore, Transaction
from wardhouse.streaming.runner import read_combined_stream, split_by_feed, start_job

# Maps each feed to its validated rows with IDs not seen in any earlier micro-batch.
Arrivals = Mapping[Feed, DataFrame]


def start_on_arrivals(
    raw: RawTables,
    store: TableStore,
    name: str,
    feeds: Sequence[Feed],
    job: Callable[[Transaction, Arrivals], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Apply `job` exactly once to each micro-batch's `Arrivals`, for feeds that require an ID."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        job(transaction, _extract_arrivals(batch_df, feeds))

    raw_df = read_combined_stream(raw, feeds)
    stream_df = union_all([raw_df, _find_new_ids(raw_df, feeds)])
    with state_on_disk(raw.spark):
        return start_job(stream_df, store, name, process_batch, interval)


def _find_new_ids(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return `feed` and `new_id` for each ID not seen in an earlier micro-batch.

    A checkpoint fixes the number of state partitions, so a streaming aggregate would buffer a
    growing number of IDs per task. `dropDuplicates` buffers none but shuffles every input row.
    To limit skew from hot IDs, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    id_col = coalesce(
        *[when(col("feed") == feed.name, col(feed.key)) for feed in feeds]
    )
    return (
        df.select("feed", id_col.alias("new_id"))
        .dropna()
        .mapInArrow(deduplicate_batches, "feed string, new_id string")
        .dropDuplicates()
    )


def _extract_arrivals(batch_df: DataFrame, feeds: Sequence[Feed]) -> Arrivals:
    def select_new_ids(feed: Feed) -> DataFrame:
        return batch_df.filter(col("feed") == feed.name).select(
            col("new_id").alias(feed.key)
        )

    dfs_by_feed = split_by_feed(batch_df.filter(isnull("new_id")), feeds)
    return {
        feed: validate(feed, df).join(select_new_ids(feed), feed.key, "left_semi")
        for feed, df in dfs_by_feed.items()
    }
