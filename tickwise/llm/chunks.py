"""Looking up what the whole corpus holds, chunk by chunk.

Documents are dealt into chunks of a bounded number of bytes. A chunk sends each of its
distinct keys once, to the bucket that the key's upper bits name, and gets an answer for
each. So the most frequent word or passage arrives once per chunk and not once per use, and
no task holds more than one chunk or one bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: The least number of chunks.
LEAST_CHUNKS = 16
#: Bytes of a key that are sent to its bucket.
KEY_BYTES = 6


def in_chunks(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with a ``chunk`` number, and the bits of a bucket's number.

    ``docs`` has ``doc_id`` and ``text``; chunks hold about ``chunk_bytes`` of text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_CHUNKS - 1, size // chunk_bytes).bit_length()
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(1 << bits)).cast("int")), bits


def lower_bits(bits: int) -> int:
    """Bits of a key below the ``bits`` that name its bucket."""
    return min(8 * KEY_BYTES, 64 - bits)


def whole_keys(keys: np.ndarray, bits: int) -> np.ndarray:
    """Cut 64-bit hashes to the bits that are used; from 65,536 buckets on, these are all."""
    return keys >> np.uint64(64 - lower_bits(bits) - bits)


def bucket_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """Number of the bucket that each whole key belongs to."""
    return (keys >> np.uint64(lower_bits(bits))).astype(np.int64)


def by_bucket(keys: np.ndarray, bits: int) -> tuple[np.ndarray, list[slice]]:
    """Buckets that sorted keys belong to, and where the keys of each one stand."""
    return runs_of(bucket_of(keys, bits))


def runs_of(numbers: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The distinct values among sorted numbers, and where each one stands."""
    values, starts = np.unique(numbers, return_index=True)
    ends = [*starts[1:].tolist(), len(numbers)]
    return values, [slice(a, b) for a, b in zip(starts.tolist(), ends)]


def pack_keys(keys: np.ndarray) -> bytes:
    """The lower bytes of the keys of one bucket; the upper ones are equal within it."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def unpack_keys(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All keys in a row, and how many each part has."""
    parts = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, KEY_BYTES)
    keys = np.zeros((len(parts), 8), np.uint8)
    keys[:, :KEY_BYTES] = parts
    return keys.view("<u8").ravel(), np.array([len(p) // KEY_BYTES for p in packed], np.int64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in a byte each, followed by those of 255 and more in full; most are small."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes()


def unpack_counts(packed: bytes, n: int) -> np.ndarray:
    """``n`` counts from ``pack_counts``."""
    counts = np.frombuffer(packed, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(packed[n:], np.int64)
    return counts
