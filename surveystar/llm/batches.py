"""Utilities for running vectorised Python over a text column in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from surveystar.workers import ship_package

# Intermediate arrays can be up to 30 times the size of the text chunk they are derived from.
CHUNK_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_FACTORS = np.random.PCG64(0).random_raw(256)

Helper = TypeVar("Helper")


def share(spark: SparkSession, helper: Helper) -> Broadcast[Helper]:
    """Broadcast an object of bounded size so that each worker reuses it, and its caches, across tasks.

    Also limits Arrow batches to just under one chunk, unless the session already sets a limit. Spark's
    default lets a task hold several off-heap copies of 64 MB of text.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(CHUNK_BYTES * 15 // 16))
    ship_package(spark)
    return spark.sparkContext.broadcast(helper)


def make_text_udf(
    spark: SparkSession, process_chunk: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Broadcast ``process_chunk`` and return a UDF that applies it to non-null texts via :func:`iter_chunks`."""
    broadcast_fn = share(spark, process_chunk)

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_fn.value, iter_chunks(batch))

    return process_batches


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of up to ``chunk_bytes``. An oversized text gets its own slice."""
    _, offsets = unpack_binary(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1,
        )
        yield texts[start:end]
        start = end


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the ``len(values) + 1`` boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``. Inverse of :func:`unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bytes_isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``byte_values``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_values for byte in range(256))),
        bool,
    )


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges ``[start, end)`` into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (ends - np.cumsum(ends - starts))[range_indices],
    )


class PieceCache:
    """Rewrite texts piece by piece, caching the result for each distinct piece.

    Words repeat often, so caching avoids most calls to an expensive function. When the cache exceeds
    ``max_bytes``, it evicts the most recently added pieces, which tend to be rare. Eviction affects
    performance but never changes results.
    """

    def __init__(
        self, rewrite: Callable[[list[str]], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self._rewrite = rewrite
        self._max_bytes = max_bytes
        self._pieces = self._results = pa.array([], pa.binary())
        # Piece hashes in ascending order, and the corresponding indices into self._pieces.
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def apply(
        self, texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Split, rewrite and rejoin each text. ``find_boundaries`` marks the first byte of each piece."""
        data, offsets = unpack_binary(texts)
        is_boundary = np.append(find_boundaries(data), True)
        # Lookahead from a text's last byte reads into the next text, so it must not cause a split.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = pc.dictionary_encode(pack_binary(data, boundaries))
        rewritten, rewritten_offsets = unpack_binary(
            self._look_up(encoded.dictionary.cast(pa.binary())).take(encoded.indices)
        )
        return pack_binary(
            rewritten, rewritten_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        hashes = _hashes(distinct_pieces)
        order = np.argsort(hashes)
        pieces = distinct_pieces.take(order)
        hashes = hashes[order]
        slots = np.searchsorted(self._hashes, hashes)

        cache_indices = np.zeros(len(pieces), np.int32)
        is_miss = np.ones(len(pieces), bool)
        if len(self._pieces):
            cache_indices = self._places.take(slots, mode="clip")
            is_miss = pc.not_equal(self._pieces.take(cache_indices), pieces).to_numpy(
                zero_copy_only=False
            )
        cache_indices[is_miss] = len(self._pieces) + np.arange(is_miss.sum())

        misses = pieces.filter(is_miss)
        batches = (
            chunk.to_numpy(zero_copy_only=False).tolist()
            for chunk in iter_chunks(misses.cast(pa.string()), 8 << 10)
        )
        self._results = pa.concat_arrays(
            [
                self._results,
                *(self._rewrite(batch).cast(pa.binary()) for batch in batches),
            ]
        )
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[is_miss])
        self._places = np.insert(self._places, slots[is_miss], cache_indices[is_miss])

        cache_indices[order] = cache_indices.copy()
        results = self._results.take(cache_indices)
        self._forget_excess()
        return results

    def _forget_excess(self) -> None:
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._results.nbytes > self._max_bytes
        ):
            new_size = len(self._pieces) * 3 // 4
            self._pieces, self._results = (
                self._pieces[:new_size],
                self._results[:new_size],
            )
            self._hashes, self._places = (
                self._hashes[self._places < new_size],
                self._places[self._places < new_size],
            )


def _hashes(pieces: pa.Array) -> np.ndarray:
    """Compute a multilinear hash of each piece. Pieces must be non-empty."""
    data, offsets = unpack_binary(pieces)
    offsets_in_piece = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat(_HASH_FACTORS[offsets_in_piece & 255] * data, offsets[:-1])
