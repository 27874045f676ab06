"""Packing documents into fixed-length training sequences along a space-filling curve.

Every text becomes a hashed vector of its byte 4-grams, projected to four dimensions; the
Hilbert index of that point orders the corpus so that similar documents lie together. The
rows are range-partitioned by this key, and each partition cuts its stream of tokens into
sequences. What is left at its end is split into sequences whose lengths are powers of two,
so no sequence needs padding and no partition waits for another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.bpe import loaded, read_vocabulary
from tickwise.llm.common import map_batches, texts

#: Slots of the hashed document vector, dimensions it is projected to, bits for each of them.
SLOTS, DIMENSIONS, BITS = 1024, 4, 15


def document_points(strings: list[bytes]) -> np.ndarray:
    """One row of coordinates in [0, 2**BITS) per text; equal texts get equal points."""
    signs = np.random.default_rng(7).standard_normal((SLOTS, DIMENSIONS))
    points = np.zeros((len(strings), DIMENSIONS))
    for i, s in enumerate(strings):
        a = np.frombuffer(s.ljust(4, b"\0"), np.uint8).astype(np.uint32)
        grams = (((a[:-3] * 31 + a[1:-2]) * 131 + a[2:-1]) * 1313 + a[3:]) * np.uint32(2654435761) >> 22
        counts = np.sqrt(np.bincount(grams, minlength=SLOTS))
        points[i] = counts @ signs / np.linalg.norm(counts)
    # the projections of unit vectors are spread like a standard normal variable
    return np.clip((np.tanh(points) + 1) * 2 ** (BITS - 1), 0, 2**BITS - 1).astype(np.int64)


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each point along the Hilbert curve through the grid of ``2**bits`` cells a side."""
    x = points.T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of each level
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] = np.where(high, x[0] ^ p, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        turn = np.where(x[-1] & q, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def along_the_curve(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``curve_key``, ``doc_id`` and ``text`` of every row, similar texts close in key order."""

    def keyed(batch: pa.RecordBatch) -> pa.RecordBatch:
        strings = batch.column(1).cast(pa.binary()).to_pylist()
        keys = pa.array(hilbert_index(document_points(strings)))
        return pa.record_batch([keys, *batch.columns], ["curve_key", "doc_id", "text"])

    source = texts(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, keyed, f"curve_key long, doc_id {kind}, text string")


class _Sequences:
    """Cuts the tokens of one partition into sequences and collects their pieces."""

    def __init__(self, first_id: int, length: int):
        self.next_id, self.length, self.open = first_id, length, []
        self.filled, self.done = 0, []

    def add(self, doc_id, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            n = min(len(ids) - start, self.length - self.filled)
            self.open.append((doc_id, start, ids[start : start + n], len(ids)))
            start, self.filled = start + n, self.filled + n
            if self.filled == self.length:
                self.close(self.length)

    def close(self, length: int) -> None:
        """Give the first ``length`` open tokens a sequence of their own."""
        offset, rest = 0, []
        for doc_id, start, ids, total in self.open:
            if n := min(len(ids), length - offset):
                piece = ids[:n]
                self.done.append((doc_id, start, n, zlib.crc32(piece), total, self.next_id, offset))
                offset += n
            if n < len(ids):
                rest.append((doc_id, start + n, ids[n:], total))
        self.open, self.filled, self.next_id = rest, self.filled - length, self.next_id + 1

    def finish(self) -> None:
        """Split what is left into sequences as long as powers of two."""
        while self.filled:
            self.close(1 << (self.filled.bit_length() - 1))

    def take(self) -> list[tuple]:
        out, self.done = self.done, []
        return out


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    length: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document's tokens, each followed by ``end_id``, into sequences.

    One row per piece of a document: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Sequences hold
    ``length`` tokens, or a smaller power of two at the end of a partition. Null and empty
    texts consist of ``end_id`` alone; repeated rows are packed each on their own. An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    keyed = along_the_curve(docs, id_col, text_col)
    kind = keyed.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        out = _Sequences(TaskContext.get().partitionId() << 40, length)
        last = np.array([end_id], np.int32)
        id_type = None

        def rows() -> pa.RecordBatch:
            columns = list(zip(*out.take())) or [[]] * 7
            kinds = [id_type, *[pa.int64()] * 6]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            counts, ids = bpe.encode_all(batch.column(1))
            for doc_id, own in zip(batch.column(0).to_pylist(), np.split(ids, np.cumsum(counts)[:-1])):
                out.add(doc_id, np.concatenate([own, last]))
            yield rows()
        if id_type is not None:
            out.finish()
            yield rows()

    # documents with equal keys are spread by their ids, so a large group of copies is split
    placed = keyed.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
    fields = ", ".join(f"{n} long" for n in names[1:])
    return placed.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, {fields}")
