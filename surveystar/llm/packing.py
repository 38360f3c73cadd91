"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass encodes the documents and records each one's offset within its partition. Prefix sums
of the partition totals convert these to global offsets, and the second pass splits the token stream
into sequences. Neither texts nor tokens are shuffled, and only the final sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.llm.batches import share, unpack_binary
from surveystar.llm.corpus import sanitise_text
from surveystar.llm.offsets import partition_token_offset
from surveystar.llm.tokens import TOKEN_ID_DTYPE, Encoder
from surveystar.operators.lineage import materialize

SEQUENCE_LENGTH = 2048

_STREAM_SCHEMA = (
    "doc_id bigint, ids binary, doc_tokens bigint, part int, start_in_part bigint"
)


def pack_documents(
    docs: DataFrame, encoder: Encoder, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents into sequences of ``sequence_length`` tokens, returning one boundary record per segment.

    ``doc_id`` and ``doc_tokens`` describe the document, ``start`` and ``length`` locate the segment in
    it, and ``sequence_id`` and ``offset`` locate the segment in its sequence. ``ids`` holds the
    segment's token ids, and ``ids_crc32`` is their checksum.

    Rows are packed in input order, including duplicates and rows with a null id. An empty text
    encodes to just the end-of-document token. The first pass is materialised to shared storage, so
    losing an executor can't change any offsets.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    encode_partition = partial(_encode_partition, share(docs.sparkSession, encoder))
    encoded_df = materialize(
        docs.select("doc_id", sanitise_text().alias("text")).mapInArrow(
            encode_partition, _STREAM_SCHEMA
        )
    )

    doc_start = F.col("first_token")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    segment_end = F.least(doc_end, sequence_start + sequence_length)
    offset_in_doc = segment_start - doc_start
    segment_length = segment_end - segment_start
    ids = F.substring(
        "ids",
        TOKEN_ID_DTYPE.itemsize * offset_in_doc + 1,
        TOKEN_ID_DTYPE.itemsize * segment_length,
    )
    sequence_id_bounds = (
        F.call_function("div", position, F.lit(sequence_length))
        for position in (doc_start, doc_end - 1)
    )
    return (
        encoded_df.withColumn(
            "first_token",
            partition_token_offset(encoded_df, "part", "doc_tokens")
            + F.col("start_in_part"),
        )
        .withColumn("sequence_id", F.explode(F.sequence(*sequence_id_bounds)))
        .select(
            "doc_id",
            offset_in_doc.alias("start"),
            segment_length.alias("length"),
            F.crc32(ids).alias("ids_crc32"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            ids.alias("ids"),
        )
    )


def assemble_sequences(
    segments_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble the segments from :func:`pack_documents` into ``sequence_id, n_tokens, ids, boundaries`` rows.

    A short sequence is padded to ``sequence_length`` unless its token count is a power of two.
    """
    boundary = F.struct("offset", "doc_id", "start", "length")
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(boundary.alias("record"), "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    padded_ids = F.call_function(
        "rpad",
        ids,
        F.lit(TOKEN_ID_DTYPE.itemsize * sequence_length),
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        F.col("pieces.record").alias("boundaries"),
    )


def _encode_partition(
    encoder: Broadcast[Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_count = 0
    for doc_ids, ids in encoder.value.encode_batches(batches):
        offsets = token_count + unpack_binary(ids)[1] // TOKEN_ID_DTYPE.itemsize
        token_count = offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.cast(pa.int64()),
                "ids": ids.cast(pa.binary()),
                "doc_tokens": np.diff(offsets),
                "part": np.full(len(ids), partition_id, np.int32),
                "start_in_part": offsets[:-1],
            }
        )
