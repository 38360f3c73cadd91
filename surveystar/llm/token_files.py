"""Store token ids in Arrow stream files that a training job can memory-map for zero-copy reads.

A folder contains one shard file per task and a Parquet ``manifest`` that lists them in order. Each
shard is a stream of record batches with one row per sequence:

- ``ids``: a fixed-size list of uint16, or uint32 if the vocabulary requires it.
- ``mask``: a fixed-size list of booleans, false for the padding in a shard's last sequence.
- ``documents``: the ``doc_id`` and ``end`` offset of each document that ends in the sequence.

The stream format has no index, so the manifest also records each batch's byte offset. Every task
attempt writes to a unique file name and Spark commits the manifest, so orphaned files from failed
or duplicate attempts are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveystar.llm.batches import pack_binary, share, unpack_binary
from surveystar.llm.corpus import sanitise_text
from surveystar.llm.offsets import partition_token_offset
from surveystar.llm.packing import SEQUENCE_LENGTH
from surveystar.llm.tokens import TOKEN_ID_DTYPE, Encoder
from surveystar.storage import qualify_path
from surveystar.workers import ship_package

_MANIFEST_SCHEMA = "shard int, file string, tokens bigint, batch_positions array<bigint>, batch_sequences array<bigint>"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame, encoder: Encoder, folder: str, length: int = SEQUENCE_LENGTH
) -> None:
    """Write all rows' token ids in ascending ``doc_id`` order to ``folder``, which must not contain a manifest.

    Null ids sort first. Duplicate rows are all written, and rows with the same id are ordered by a
    hash of their text. An empty text yields only the end-of-document token. The folder must be
    accessible to PyArrow on the executors, e.g. on a shared mount, HDFS, S3, GCS or Azure.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    sorted_docs = (
        docs.select("doc_id", sanitise_text().alias("text"))
        .withColumns({"content": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange("doc_id", "content", "origin")
        .sortWithinPartitions("doc_id", "content")
    )
    write_partition = partial(
        _write_shard, share(spark, encoder), qualify_path(spark, folder), length
    )
    sorted_docs.select("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for every document. ``start`` is its global token offset."""
    ship_package(spark)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards = manifest.select(
        "shard",
        "file",
        partition_token_offset(manifest, "shard", "tokens").alias("start"),
    )
    repartitioned = shards.repartitionById(max(manifest.count(), 1), "shard")
    return repartitioned.mapInArrow(
        partial(_read_shards, qualify_path(spark, folder)), _DOCUMENTS_SCHEMA
    )


class SequenceReader:
    """A random-access reader for token sequences that does not need Spark. Local files are memory-mapped."""

    def __init__(self, folder: str) -> None:
        self._files, self._folder = _resolve_file_system(folder)
        manifest = pq.read_table(
            f"{self._folder}/manifest", filesystem=self._files
        ).sort_by("shard")
        self._names = manifest["file"].to_pylist()
        self._shards = pc.list_parent_indices(
            manifest["batch_positions"].combine_chunks()
        ).to_numpy()
        self._positions = pc.list_flatten(manifest["batch_positions"]).to_numpy()
        self._firsts = np.append(
            0, np.cumsum(pc.list_flatten(manifest["batch_sequences"]).to_numpy())
        )

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and mask as views of the file."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch_idx = np.searchsorted(self._firsts, number, "right") - 1
        with self._files.open_input_file(
            f"{self._folder}/{self._names[self._shards[batch_idx]]}"
        ) as source:
            schema = pa.ipc.read_schema(source)
            source.seek(self._positions[batch_idx])
            sequences = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        row_idx = number - self._firsts[batch_idx]
        return sequences["ids"][row_idx].values, sequences["mask"][row_idx].values


def _resolve_file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    fs, path = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    return (
        pafs.LocalFileSystem(use_mmap=True)
        if isinstance(fs, pafs.LocalFileSystem)
        else fs
    ), path


def _write_shard(
    encoder: Broadcast[Encoder],
    folder: str,
    length: int,
    documents: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = _sequence_batches(encoder.value, length, documents)
    if (batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.arrows"
    n_tokens = 0
    offsets = []
    batch_sizes = []
    fs, folder = _resolve_file_system(folder)
    fs.create_dir(folder)
    with fs.open_output_stream(f"{folder}/{file_name}") as sink, pa.ipc.new_stream(
        sink, batch.schema
    ) as writer:
        while batch is not None:
            writer.write_batch(batch)
            offsets.append(sink.tell() - pa.ipc.get_record_batch_size(batch))
            batch_sizes.append(len(batch))
            n_tokens += batch["mask"].flatten().true_count
            batch = next(batches, None)
    entry = {
        "file": [file_name],
        "tokens": [n_tokens],
        "batch_positions": [offsets],
        "batch_sequences": [batch_sizes],
    }
    yield pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **entry})


def _sequence_batches(
    encoder: Encoder, length: int, documents: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk of documents into a batch of sequences, carrying leftover tokens over to the next chunk."""
    dtype = np.uint16 if encoder.largest_id < 2**16 else np.uint32
    ids = np.empty(0, dtype)
    doc_ids = pa.array([], pa.int64())
    ends = np.empty(0, np.int64)
    for new_doc_ids, new_ids in encoder.encode_batches(documents):
        data, offsets = unpack_binary(new_ids)
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids.cast(pa.int64())])
        ends = np.append(ends, len(ids) + offsets[1:] // TOKEN_ID_DTYPE.itemsize)
        ids = np.append(ids, data.view(TOKEN_ID_DTYPE).astype(dtype))
        if n_packed := len(ids) - len(ids) % length:
            n_complete_docs = np.searchsorted(ends, n_packed, "right")
            yield _as_sequences(
                ids[:n_packed],
                doc_ids[:n_complete_docs],
                ends[:n_complete_docs],
                length,
            )
            ids = ids[n_packed:]
            doc_ids = doc_ids[n_complete_docs:]
            ends = ends[n_complete_docs:] - n_packed
    if len(ids):
        yield _as_sequences(ids, doc_ids, ends, length)


def _as_sequences(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    mask = np.pad(np.ones(len(ids), bool), padding)
    list_offsets = np.searchsorted(ends, np.arange(0, len(mask) + 1, length), "right")
    documents = pa.StructArray.from_arrays(
        [doc_ids, pa.array((ends - 1) % length + 1, pa.int32())], ["doc_id", "end"]
    )
    return pa.record_batch(
        {
            "ids": pa.FixedSizeListArray.from_arrays(np.pad(ids, padding), length),
            "mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "documents": pa.ListArray.from_arrays(
                list_offsets.astype(np.int32), documents
            ),
        }
    )


def _read_shards(
    folder: str, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_file_system(folder)
    for shard in (shard for batch in shards for shard in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{shard['file']}") as source:
            yield from _iter_shard_documents(pa.ipc.open_stream(source), shard["start"])


def _iter_shard_documents(
    batches: Iterator[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that end in each batch of a shard. ``start`` is the shard's global token offset."""
    pending_ids = np.empty(0, TOKEN_ID_DTYPE)
    for batch in batches:
        row_idx = pc.list_parent_indices(batch["documents"]).to_numpy()
        documents = batch["documents"].flatten()
        ends = (
            len(pending_ids)
            + row_idx * batch["ids"].type.list_size
            + documents.field("end").to_numpy()
        )
        offsets = np.append(0, ends)
        ids = np.concatenate(
            [pending_ids, batch["ids"].flatten().filter(batch["mask"].flatten())],
            dtype=TOKEN_ID_DTYPE,
        )
        yield pa.record_batch(
            {
                "doc_id": documents.field("doc_id"),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_binary(ids, TOKEN_ID_DTYPE.itemsize * offsets).cast(
                    pa.binary()
                ),
            }
        )
        pending_ids = ids[offsets[-1] :]
        start = start + offsets[-1]
