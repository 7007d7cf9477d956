"""Store a tokenized corpus as seekable Zstandard files with random access to each document.

    <location>/part-000000.zst   one frame of little-endian token ids per document, sorted by doc_id
    <location>/manifest/         Parquet: each file's last doc_id, token count and token offset

Each file's index lists its document ids, and its seek table holds their sizes and checksums. The
manifest is written last, so a corpus without one is incomplete.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from wardhouse.llm.id_ranges import compute_range_bounds, get_range_index
from wardhouse.llm.seekable import SeekableReader, SeekableWriter
from wardhouse.llm.tokenizing import Encoder, Tokenization
from wardhouse.llm.words import lengths_to_offsets
from wardhouse.sources.folder import Folder
from wardhouse.sources.tasks import resolve_filesystem

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file bigint, last_doc_id bigint, documents bigint, tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# The index header holds the bytes per token id and the number of documents with a null doc_id.
_INDEX_HEADER_FORMAT = "<II"
_BUFFER_BYTES = 1 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenization: Tokenization,
    docs_per_file: int = 25_000,
) -> None:
    """Tokenize `docs` without truncation and write them to a new folder shared by all executors.

    Each task writes one doc_id range to a temporary file and renames it on completion, so retries
    are idempotent. Null and empty texts produce only the end token. Every row is written: null ids
    sort first, and duplicate ids are ordered by text. Other columns are ignored, and an empty
    input produces an empty manifest.
    """
    folder = Folder(docs.sparkSession, location)
    if folder.exists(_MANIFEST):
        raise FileExistsError(f"{location} already holds a corpus")
    upper_bounds = compute_range_bounds(docs, docs_per_file)
    assigned_docs = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        get_range_index(upper_bounds).alias("file"),
    )
    sorted_docs = assigned_docs.repartitionById(
        max(len(upper_bounds), 1), "file"
    ).sortWithinPartitions("doc_id", "text")
    manifest = sorted_docs.mapInArrow(
        partial(_write_file, folder.uri, tokenization), _MANIFEST_SCHEMA
    )
    token_offset = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    manifest.withColumn("start", token_offset).write.parquet(folder / _MANIFEST)


def read_token_files(
    spark: SparkSession, location: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose `doc_id` is in `requested_docs`.

    Only the required files and frames are read. A corrupt frame fails the read.

    Returns:
        `doc_id`, `start` (the document's token offset in the corpus), `n_tokens`, and
        `ids` as little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, location)
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        folder / _MANIFEST
    )
    upper_bounds = sorted(
        bound for (bound,) in manifest.select("last_doc_id").dropna().collect()
    )
    if requested_docs is not None:
        requests_by_file = requested_docs.select(
            "doc_id", get_range_index(upper_bounds).alias("file")
        ).groupBy("file")
        manifest = manifest.join(
            requests_by_file.agg(collect_set("doc_id").alias("wanted")), "file"
        )
    partitioned_manifest = manifest.repartitionById(
        max(len(upper_bounds), 1), col("file").cast("int")
    )
    return partitioned_manifest.mapInArrow(
        partial(_read_files, folder.uri), _DOCUMENT_SCHEMA
    )


def _file_name(file_index: int) -> str:
    return f"part-{file_index:06d}.zst"


def _write_file(
    uri: str, tokenization: Tokenization, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder, (filesystem, root) = Encoder(tokenization), resolve_filesystem(uri)
    file_index = first_batch["file"][0].as_py()
    temp_path = f"{root}/_draft-{uuid4().hex}"
    doc_id_batches, token_count = [], 0
    filesystem.create_dir(root)
    with filesystem.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        writer = SeekableWriter(stream)
        for batch in chain([first_batch], batches):
            # Copy the ids, since a view would keep the batch's texts in memory.
            doc_id_batches.append(pa.concat_arrays([batch["doc_id"]]))
            for token_bytes in encoder.encode(batch["text"]):
                writer.add(token_bytes)
                token_count += len(token_bytes) // encoder.id_type.itemsize
        doc_ids = pa.concat_arrays(doc_id_batches)
        header = struct.pack(
            _INDEX_HEADER_FORMAT, encoder.id_type.itemsize, doc_ids.null_count
        )
        writer.finish(header + doc_ids.drop_null().to_numpy().astype("<i8").tobytes())
    filesystem.move(temp_path, f"{root}/{_file_name(file_index)}")
    manifest_entry = [[file_index], doc_ids[-1:], [len(doc_ids)], [token_count]]
    yield pa.record_batch(
        manifest_entry, ["file", "last_doc_id", "documents", "tokens"]
    )


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{root}/{_file_name(entry['file'])}") as file:
            yield from _read_documents(
                SeekableReader(file), entry["start"], entry.get("wanted")
            )


def _read_documents(
    reader: SeekableReader, file_token_offset: int, requested_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    bytes_per_token, null_id_count = struct.unpack_from(
        _INDEX_HEADER_FORMAT, reader.index
    )
    non_null_ids = np.frombuffer(
        reader.index, "<i8", offset=struct.calcsize(_INDEX_HEADER_FORMAT)
    )
    doc_ids = pa.concat_arrays(
        [pa.nulls(null_id_count, pa.int64()), pa.array(non_null_ids)]
    )
    token_counts = reader.sizes // bytes_per_token
    token_offsets = file_token_offset + lengths_to_offsets(token_counts)

    frames = np.arange(len(doc_ids))
    if requested_ids is not None:
        frames = np.flatnonzero(pc.is_in(doc_ids, pa.array(requested_ids, pa.int64())))
    split_points = (
        np.flatnonzero(np.diff(token_counts[frames].cumsum() // _TOKENS_PER_BATCH)) + 1
    )
    for batch_frames in np.split(frames, split_points):
        token_arrays = (
            np.frombuffer(reader.read(frame), f"<u{bytes_per_token}")
            for frame in batch_frames
        )
        token_ids = pa.array(
            [values.astype("<u4").tobytes() for values in token_arrays], pa.binary()
        )
        columns = [
            doc_ids.take(batch_frames),
            token_offsets[batch_frames],
            token_counts[batch_frames],
            token_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
