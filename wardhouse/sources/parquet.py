"""Parquet writer settings for files that the warehouse reads back."""

from pyspark.sql import DataFrame, DataFrameWriter

# Spark assigns files to tasks by size and cannot split a row group, which can hold millions of
# well-compressed rows. Capping rows per file spreads them over all cores and bounds per-task sorts.
ROWS_PER_FILE = 200_000


def create_table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer configured for raw, stored and intermediate tables."""
    return rows.write.options(maxRecordsPerFile=ROWS_PER_FILE, compression="zstd")
