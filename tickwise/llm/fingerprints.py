"""Order MinHash fingerprints: signatures of a text that react to edits and to their order.

The text's k-mers are numbered by occurrence, so a repeated k-mer counts each time. Every
slot of the signature orders them by a hash of its own, takes the smallest few, puts these
back in text order and hashes the tuple. The share of equal slots estimates how close two
texts are in edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.common import texts, write_and_read

#: Characters in a k-mer, k-mers in a tuple, slots in a fingerprint.
K, PICKED, SLOTS = 8, 2, 24
_TURNS = np.random.default_rng(11).integers(1, 2**32, SLOTS, dtype=np.uint32) | np.uint32(1)
_NONE = np.zeros(SLOTS, np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 32-bit values so that their order says nothing about the text."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def order_minhash(text: str) -> np.ndarray:
    """The signature's slots; all zero for an empty text."""
    if not text:
        return _NONE
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) < K:
        codes = np.pad(codes, (0, K - len(codes)))
    n = len(codes) - K + 1
    grams = codes[:n] + np.uint32(1)
    for i in range(1, K):
        grams = grams * np.uint32(0x01000193) + codes[i : i + n]
    # equal k-mers side by side, in text order: the place in such a run is the occurrence number
    ranked = np.sort(_mix(grams).astype(np.uint64) << np.uint64(32) | np.arange(n, dtype=np.uint64))
    grams, places = (ranked >> np.uint64(32)).astype(np.uint32), ranked.astype(np.uint32)
    new = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    numbers = np.arange(n) - np.repeat(new, np.diff(np.append(new, n)))
    marks = _mix(grams + numbers.astype(np.uint32) * np.uint32(0x9E3779B9))
    slots, turned = np.empty(SLOTS, np.uint32), np.empty_like(marks)
    picked = np.empty((SLOTS, min(PICKED, n)), np.int64)
    for s in range(SLOTS):
        np.multiply(marks, _TURNS[s], out=turned)
        for p in range(picked.shape[1]):
            picked[s, p] = best = turned.argmin()
            turned[best] = 0xFFFFFFFF
    picked = np.take_along_axis(picked, places[picked].argsort(axis=1), axis=1)
    slots = np.full(SLOTS, 17, np.uint32)
    for column in picked.T:
        slots = _mix(slots * np.uint32(31) + marks[column])
    return slots


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal slots, from 0 to 1."""
    return float((a == b).mean())


def as_text(slots: np.ndarray) -> str:
    """The fingerprint as lower-case hexadecimal digits, eight for each slot."""
    return slots.astype(">u4").tobytes().hex()


def spliced(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of the following one."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


_FIELDS = {
    "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
}
_SCHEMA = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def compare(text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
    """The values of ``_FIELDS`` for a text and the one that follows it."""
    edited = spliced(text, following)
    marks = order_minhash(edited) if edited != text else own
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return len(text), digest, as_text(own), as_text(marks), likeness(own, marks), likeness(own, other)


def _batch(id_type: pa.DataType, rows: list[tuple], more: dict[str, pa.DataType]) -> pa.RecordBatch:
    kinds = {"doc_id": id_type} | _FIELDS | more
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and the same text with its end replaced, and compare them.

    Documents follow each other by descending id, the last one by the first; the replacement
    is the next document's beginning. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts
    count as empty, rows with equal ids follow in the order of a hash of their text, a single row follows itself.

    The rows are sorted in ranges of ids, and each range is read once as a stream. Only the
    first and last text of a range are kept aside, to join the ranges end to end.
    """
    source = texts(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    edge = {"part": pa.int32(), "edge": pa.string(), "text": pa.string()}
    none = (None,) * len(_FIELDS)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, id_type = TaskContext.get().partitionId(), None, None
        for batch in batches:
            id_type, rows = batch.schema.field(0).type, []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = before[2] if before and before[1] == text else order_minhash(text)
                if before:
                    rows.append((before[0], *compare(*before[1:], text, own), part, None, None))
                else:
                    rows.append((doc_id, *none, part, "first", text))
                before = doc_id, text, own
            yield _batch(id_type, rows, edge)
        if before:
            yield _batch(id_type, [(before[0], *none, part, "last", before[1])], edge)

    # range borders are found from a sample of these keys, which reaches the driver: no whole texts
    keys = [F.desc("doc_id"), F.xxhash64("text")]
    ordered = source.repartitionByRange(*keys).sortWithinPartitions(*keys, "text")
    table = write_and_read(
        ordered.mapInArrow(walk, f"doc_id {kind}, {_SCHEMA}, part int, edge string, text string"), "fingerprints"
    )
    parts = [r["part"] for r in table.where("edge = 'first'").select("part").orderBy("part").collect()]
    follows = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    ends = table.where("edge = 'last'").select("doc_id", "text", "part").join(follows, "part")
    starts = table.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, *compare(text, order_minhash(text), following, order_minhash(following)))
                for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns))
            ]
            yield _batch(batch.schema.field(0).type, rows, {})

    joined = ends.join(starts, "next_part").select("doc_id", "text", "next_text").mapInArrow(finish, f"doc_id {kind}, {_SCHEMA}")
    return table.where("edge is null").select("doc_id", *_FIELDS).unionByName(joined)
