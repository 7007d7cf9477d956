"""Shuffle rows uniformly into exactly sized shards using a hypergeometric communication matrix.

In a uniformly random permutation, the row counts sent from each source block to each target block
form a hypergeometric matrix. Sampling that matrix first, then permuting within blocks before and
after the exchange, gives the same distribution without a global sort (Gustedt, "Efficient sampling
of random permutations", 2008).

Each shard is split into multiple target blocks, so no task holds an entire shard. The full matrix
is never materialized either: each task generates the matrix rows it needs from the seed.

A retried task must route every row identically, so each row needs a stable position. Parquet rows
already have one, so the exchange is the only shuffle that `shuffle_table_into_shards` needs.
`shuffle_into_shards` accepts any DataFrame and uses an extra shuffle to assign positions by key.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from wardhouse.llm.words import lengths_to_offsets, to_struct_array

_MIN_BLOCKS = 256


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    rows_per_block: int = 100_000,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, using a uniformly random permutation.

    Shard sizes differ by at most one row, and slots are consecutive from 0 within each shard. Rows
    are positioned by a hash of `keys` rather than by input partitioning, so the same rows and seed
    give the same result after executor loss and on any cluster. `keys` should be close to unique to
    avoid task skew.

    Rows with null or duplicate keys, including exact duplicates, each get their own slot. All
    columns are preserved, except that an existing `shard` or `slot` is replaced. If there are fewer
    rows than shards, the trailing shards are empty.
    """
    num_partitions = _block_count(df.count(), rows_per_block)
    keyed = (
        df.drop("shard", "slot")
        .select(struct("*").alias("row"), xxhash64(lit("place"), *keys).alias("key"))
        .withColumn("part", pmod("key", lit(num_partitions)))
    )
    partition_window = Window.partitionBy("part").orderBy(
        "key", xxhash64(col("row").cast("string"))
    )
    indexed = keyed.withColumn("rank", row_number().over(partition_window) - 1)
    partition_sizes = keyed.groupBy("part").count().toArrow().sort_by("part")
    return _shuffle_blocks(indexed, partition_sizes, shards, seed, rows_per_block)


def shuffle_table_into_shards(
    spark: SparkSession,
    location: str,
    shards: int,
    seed: int = 0,
    rows_per_block: int = 100_000,
) -> DataFrame:
    """Shard the Parquet table at `location` like `shuffle_into_shards`, shuffling each row once.

    Rows are identified by file and row index, so no unique key is required. The same files and seed
    give the same result regardless of table location or input splits. Nulls, duplicate rows, extra
    columns and empty tables are handled as in `shuffle_into_shards`.
    """
    df = spark.read.parquet(location).drop("shard", "slot")
    metadata = df.metadataColumn("_metadata")
    indexed = df.select(
        struct("*").alias("row"),
        metadata["file_path"].alias("file"),
        xxhash64(metadata["file_path"]).alias("part"),
        metadata["row_index"].alias("rank"),
    )
    partition_sizes = indexed.groupBy("file", "part").count().toArrow().sort_by("file")
    return _shuffle_blocks(indexed, partition_sizes, shards, seed, rows_per_block)


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write a new Parquet table partitioned by `shard`, with each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random count matrix whose row and column sums equal the source and target block sizes."""

    source_sizes: np.ndarray
    target_sizes: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        """Return the number of rows that the source block sends to each target block.

        The source range is repeatedly bisected, dividing the target capacities between the halves.
        Each split has its own seed, so every task that computes it gets the same sample.
        """
        low = 0
        high = len(self.source_sizes)
        capacities = self.target_sizes
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = sample_without_replacement(
                rng, capacities, self.source_sizes[low:mid].sum()
            )
            if source < mid:
                high, capacities = mid, left_counts
            else:
                low, capacities = mid, capacities - left_counts
        return capacities

    def targets(self, source: int) -> np.ndarray:
        """Return the target block for each row of the source block, after local permutation.

        Permuting the target block IDs is equivalent to permuting the rows and avoids a sort.
        """
        target_ids = np.repeat(
            np.arange(len(self.target_sizes), dtype=np.int32), self.row(source)
        )
        return np.random.default_rng([self.seed, source, source + 1]).permutation(
            target_ids
        )


def sample_without_replacement(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample without NumPy's population limit of one billion.

    Items are added to or removed from the sample with equal probability until it has `sample_size`
    items. Each step treats items symmetrically, so all samples of that size are equally likely.
    """
    sampled = np.zeros_like(population)
    while remaining := sample_size - sampled.sum():
        pool = population - sampled if remaining > 0 else sampled
        sampled += np.sign(remaining) * rng.binomial(pool, abs(remaining) / pool.sum())
    return sampled


def _shuffle_blocks(
    indexed: DataFrame,
    partition_sizes: pa.Table,
    shards: int,
    seed: int,
    rows_per_block: int,
) -> DataFrame:
    """Shuffle each `row` to its target block, then permute the rows within each block.

    A row is identified by its partition (`part`) and its `rank` within it. `partition_sizes` lists
    the partitions in order with their row `count`.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    routed = indexed.select(
        "row",
        _assign_target_block(partition_sizes, shards, seed, rows_per_block).alias(
            "route"
        ),
    )
    target_window = Window.partitionBy("shard", "first_slot").orderBy(
        xxhash64(lit(f"reorder {seed}"), "number"), "number"
    )
    return (
        routed.select("row", "route.*")
        .withColumn("slot", col("first_slot") + row_number().over(target_window) - 1)
        .select("row.*", "shard", "slot")
    )


def _assign_target_block(
    partition_sizes: pa.Table, shards: int, seed: int, rows_per_block: int
) -> Column:
    """Return each row's global index (`number`) and its target block's `shard` and `first_slot`.

    Source blocks are evenly sized ranges of global indices, regardless of partition skew.
    """
    part_ids = partition_sizes["part"].to_numpy()
    part_offsets = lengths_to_offsets(partition_sizes["count"].to_numpy())
    part_order = np.argsort(part_ids)
    num_rows = part_offsets[-1]
    source_sizes = _split_evenly(num_rows, _block_count(num_rows, rows_per_block))
    source_offsets = lengths_to_offsets(source_sizes)
    blocks_per_shard = math.ceil(len(source_sizes) / shards)
    target_sizes = np.array(
        [
            _split_evenly(size, blocks_per_shard)
            for size in _split_evenly(num_rows, shards)
        ]
    )
    first_slots = (target_sizes.cumsum(axis=1) - target_sizes).ravel()
    matrix = CommunicationMatrix(source_sizes, target_sizes.ravel(), seed)

    def route_rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        get_targets = lru_cache(maxsize=2)(matrix.targets)
        for part, rank in batches:
            part_indices = part_order[
                np.searchsorted(part_ids, part.to_numpy(), sorter=part_order)
            ]
            row_indices = part_offsets[part_indices] + rank.to_numpy()
            sources = np.searchsorted(source_offsets, row_indices, side="right") - 1
            targets = np.empty(len(row_indices), np.int32)
            for source in np.unique(sources):
                mask = sources == source
                targets[mask] = get_targets(source)[
                    row_indices[mask] - source_offsets[source]
                ]
            yield to_struct_array(
                number=row_indices,
                shard=targets // blocks_per_shard,
                first_slot=first_slots[targets],
            )

    result_type = "struct<number: bigint, shard: int, first_slot: bigint>"
    return arrow_udf(route_rows, result_type)("part", "rank")


def _block_count(num_rows: int, rows_per_block: int) -> int:
    return max(_MIN_BLOCKS, math.ceil(num_rows / rows_per_block))


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
