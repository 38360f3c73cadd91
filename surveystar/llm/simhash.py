"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints within a small Hamming distance are closer still in at least one segment. Each segment
is therefore used as a hash table key: a fingerprint probes a small Hamming ball around each of its
segments, and the resulting candidates are verified on all 64 bits.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from surveystar.llm.batches import ranges, make_text_udf
from surveystar.llm.corpus import sanitise_text
from surveystar.operators.components import (
    connected_components,
    local_connected_components,
)
from surveystar.operators.lineage import materialize, materialize_with_metrics
from surveystar.operators.lookup import lookup_join
from surveystar.workers import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
# 32-bit keys limit random collisions to a few per key, even with tens of billions of documents.
_SEGMENT_BITS = (range(32), range(32, 64))
_SHINGLE_BATCH_SIZE = 2**15
_COMPARISON_BATCH_SIZE = 2**20


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the bigint ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. A text shorter than a shingle counts as one shingle, and
    a text with no words has fingerprint 0. Matching ignores ids, so rows with duplicate or null ids
    are grouped by their own text. A group with only null ids has a null ``component_id``.

    Texts are scanned once, and fingerprints are deduplicated before the search.
    """
    fingerprints = materialize(
        docs.select("doc_id", _fingerprint(docs.sparkSession, shingle_words))
    )
    return lookup_join(
        fingerprints,
        _group_fingerprints(fingerprints, max_distance).drop("is_first"),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_duplicate_groups`.

    The row with the smallest id is kept (nulls last), with ties broken by smallest fingerprint and
    then smallest text. If ids are unique, duplicates are removed with an anti join on id. Otherwise
    the texts are fingerprinted again and partially deduplicated before the shuffle.
    """
    fingerprint_col = _fingerprint(docs.sparkSession, shingle_words)
    fingerprints = materialize(docs.select("doc_id", fingerprint_col))
    groups = _group_fingerprints(fingerprints, max_distance)

    # The build side grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    if fingerprints.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("component_id"))
        duplicates = (
            lookup_join(fingerprints, groups, ["fingerprint"])
            .where(is_duplicate)
            .select("doc_id")
            .hint("shuffle_hash")
        )
        return docs.join(
            duplicates, docs["doc_id"].eqNullSafe(duplicates["doc_id"]), "left_anti"
        )

    rows = docs.select(F.struct("*").alias("row"), fingerprint_col)
    first_row = F.min_by(
        "row", F.struct(F.isnull("row.doc_id"), "row.doc_id", "row.text")
    ).alias("row")
    canonical = groups.where("is_first").hint("shuffle_hash")
    return (
        rows.groupBy("fingerprint")
        .agg(first_row)
        .join(canonical, "fingerprint", "left_semi")
        .select("row.*")
    )


def fingerprints_of(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half its XXH64 shingle hashes, after ASCII lower-casing."""
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
        bit_votes = np.zeros(64, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        ):
            bit_counts = (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            bit_votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
        majority_bits[row] = bit_votes > 0
    return pa.array(np.packbits(majority_bits).view(np.int64))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_bits: int = 12
) -> DataFrame:
    """Return ``(node, other)`` edges that connect fingerprints within ``max_distance``, using an exact search.

    ``fingerprints`` must be materialized and distinct. Many near duplicates can skew a bucket, so
    buckets with more than ``2 ** bucket_bits`` entries are split into cells of at most that size,
    such that any two matching fingerprints share a cell.
    Each task returns a spanning forest of its verified matches rather than every pair.
    """
    segments = _build_segments(max_distance, bucket_bits)
    hamming_balls = _struct_array_literal(
        [(seg.mask, flip) for seg in segments for flip in seg.flips],
        "mask bigint, flip bigint",
    )
    key = F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask"))
    is_entry = F.col("flip") == 0

    def generate_probes(df: DataFrame) -> DataFrame:
        # Distance is symmetric, so only the larger of two neighbouring keys needs to probe the other.
        probes = df.select("*", F.inline(hamming_balls)).withColumn("key", key)
        return probes.where(
            F.col("key") <= F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    probes = generate_probes(fingerprints.select("fingerprint"))
    skewed = (
        probes.where(is_entry)
        .groupBy("mask", "key")
        .count()
        .where(F.col("count") > 2**bucket_bits)
    )
    split_keys = generate_probes(skewed.toDF("segment", "fingerprint", "count")).where(
        F.col("mask") == F.col("segment")
    )
    split_keys, metrics = materialize_with_metrics(
        split_keys.select("mask", "key").distinct(), buckets=F.count("*")
    )
    if metrics["buckets"]:
        cell_masks = F.when(F.isnull("is_split"), F.array("mask"))
        for seg in segments:
            cell_masks = cell_masks.when(
                F.col("mask") == seg.mask,
                _struct_array_literal(zip(seg.cell_masks), "mask bigint")["mask"],
            )
        flagged = lookup_join(
            probes, split_keys.withColumn("is_split", F.lit(True)), ["mask", "key"]
        )
        probes = flagged.select(
            "fingerprint", "flip", F.explode(cell_masks).alias("mask")
        ).withColumn("key", key)

    fingerprint = F.col("fingerprint")
    buckets = (
        probes.join(
            probes.where(is_entry).select("mask", "key").hint("merge"),
            ["mask", "key"],
            "left_semi",
        )
        .groupBy("mask", "key")
        .agg(
            F.collect_list(F.when(is_entry, fingerprint)).alias("entries"),
            F.collect_list(fingerprint).alias("probes"),
        )
        .where(F.size("probes") > 1)
    )
    ship_package(fingerprints.sparkSession)
    return buckets.select("entries", "probes").mapInArrow(
        partial(_verify_candidates, max_distance), "node bigint, other bigint"
    )


def _fingerprint(spark: SparkSession, shingle_words: int) -> Column:
    simhash_udf = make_text_udf(
        spark, partial(fingerprints_of, shingle_words=shingle_words), "bigint"
    )
    return simhash_udf(sanitise_text()).alias("fingerprint")


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``component_id``. ``is_first`` flags the group's lowest-id member."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("long").alias("doc_id")
        )
    )
    components = connected_components(
        find_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "fingerprint")
    canonical = materialize(
        distinct.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min(sort_key).alias("first"))
    )
    first_key = F.coalesce("first", sort_key)
    return distinct.join(
        lookup_join(components, canonical, ["component"]), "fingerprint", "left"
    ).select(
        "fingerprint",
        first_key["doc_id"].alias("component_id"),
        (first_key["fingerprint"] == F.col("fingerprint")).alias("is_first"),
    )


@dataclass(frozen=True)
class _Segment:
    """Bit masks for one hash table: its key, its Hamming ball flips, and the wider keys that split a skewed bucket."""

    mask: int
    flips: list[int]
    cell_masks: list[int]


def _build_segments(max_distance: int, bucket_bits: int) -> list[_Segment]:
    """Build the segments to search. Any matching pair is within the search radius of at least one segment."""
    if not 0 <= max_distance <= min(bucket_bits, 7):
        raise ValueError("max_distance must be from 0 to 7, and at most bucket_bits")
    radius, remainder = divmod(max_distance, len(_SEGMENT_BITS))
    block_size = bucket_bits // max(max_distance, 1)
    segments = []
    for index, bits in enumerate(_SEGMENT_BITS):
        flips = [
            _bits(flipped)
            for count in range(radius + (index <= remainder))
            for flipped in combinations(bits, count)
        ]
        # Matching fingerprints differ in at most max_distance blocks, so at least one cell masks out all of them.
        other_bits = [bit for bit in range(64) if bit not in bits]
        blocks = [
            other_bits[start : start + block_size]
            for start in range(0, len(other_bits), block_size)
        ]
        cell_masks = [
            ~_bits(chain(*ignored))
            for ignored in combinations(blocks, min(max_distance, len(blocks)))
        ]
        segments.append(_Segment(_bits(bits), flips, cell_masks))
    return segments


def _bits(positions: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(
        -(1 << 63) if position == 63 else 1 << position for position in positions
    )


def _struct_array_literal(rows: Iterable[tuple[int, ...]], schema: str) -> Column:
    names = [field.split()[0] for field in schema.split(",")]
    return F.from_json(
        F.lit(json.dumps([dict(zip(names, row)) for row in rows])),
        f"array<struct<{schema}>>",
    )


def _verify_candidates(
    max_distance: int, buckets: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in buckets:
        entry_hashes = batch["entries"].values.to_numpy()
        probe_hashes = batch["probes"].flatten().to_numpy()
        offsets = batch["entries"].offsets.to_numpy()
        bucket_idx = pc.list_parent_indices(batch["probes"]).to_numpy()
        starts = offsets[bucket_idx]
        ends = offsets[bucket_idx + 1]

        chunk_ids = np.cumsum(ends - starts) // _COMPARISON_BATCH_SIZE
        for probe_idx in np.split(
            np.arange(len(bucket_idx)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            parent_idx, entry_idx = ranges(starts[probe_idx], ends[probe_idx])
            left = probe_hashes[probe_idx][parent_idx]
            right = entry_hashes[entry_idx]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, roots = local_connected_components(left[is_match], right[is_match])
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
            )
