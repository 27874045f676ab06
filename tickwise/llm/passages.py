"""Removal of passages that documents with smaller ids already hold, byte for byte.

Every string of ``LENGTH`` bytes names the smallest-hashed 16-gram in it as its anchor, so equal
strings have equal anchors, wherever they start. Neighbouring strings mostly share one, and
form a segment. In three steps, over chunks of documents and buckets of anchors:

1. Chunks name their distinct anchors, and learn which of them occur elsewhere too, and which
   have very many segments.
2. They send the segments around those, each distinct one once. Where an anchor has several,
   all suffixes that begin in them are sorted, a few bytes at a time. Equal neighbours in that
   order yield the smallest id of each string.
   An anchor with very many segments would fill its bucket, so their strings are sent one by
   one, to buckets that a hash of the whole string names.
3. Chunks remove what a smaller document begins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tickwise.llm.chunks import bucket_of, by_bucket, in_chunks, pack_counts, pack_keys, runs_of, unpack_counts, unpack_keys, whole_keys
from tickwise.llm.common import spread, texts

LENGTH, GRAM = 50, 16
#: Bytes that are hashed at a time, small enough for the processor's cache.
STRETCH = 1 << 18
#: Text in a chunk; looking up a byte takes about 60 bytes of memory.
CHUNK_BYTES = 4_000_000
#: Segments of one anchor that may go to one bucket; each has up to 35 strings, of about 200 bytes of memory.
MOST_SEGMENTS = 20_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.iinfo(np.int64).max


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), exponent, 1 << 64))


def segments(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each segment, and the hash of its anchor.

    ``text`` holds the bytes of all documents, ``ends`` where each one ends; no string crosses
    an end.
    """
    found, first = [], 0
    while first < len(ends):
        begin = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begin + STRETCH, side="right")))
        part = _segments(text[begin : int(ends[last - 1])], ends[first:last] - begin)
        found.append((part[0] + begin, part[1] + begin, part[2]))
        first = last
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)


def _segments(text: np.ndarray, ends: np.ndarray):
    n = len(text) - LENGTH + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams, size = text.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        grams = grams[:-size] * _power(size) + grams[size:]
        size *= 2
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    # the smallest hash, and the first of equal ones, among the grams of each string
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, size = LENGTH - GRAM + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    anchors = np.minimum(least[: n], least[width - size : width - size + n]) & np.uint64(0xFFFFFFFF)
    inside = np.ones(n + 1, np.int8)
    for end in ends[:-1]:
        inside[max(0, end - LENGTH + 1) : end] = 0  # strings that would run into the next document
    inside = inside[:n].astype(bool)
    new = np.ones(n, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], n) - 1
    kept = inside[starts]
    chosen = grams[anchors[starts[kept]].astype(np.int64)]
    # anchors are the smallest of many hashes; mixed again, they spread evenly over the buckets
    chosen *= np.uint64(0x94D049BB133111EB)
    return starts[kept], stops[kept], chosen ^ (chosen >> np.uint64(31)) ^ (chosen << np.uint64(33))


def suffix_order(text: np.ndarray, places: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``places`` by their first ``LENGTH`` bytes within each of the ``groups``.

    Returns their order, and which of them begin a run of equal ones. Each round compares the
    next few bytes of those that are still equal to a neighbour, next to the number of their run,
    as one integer.
    """
    width = (64 - int(max(len(places), groups.max(initial=0) + 1)).bit_length()) // 8
    words = np.zeros(len(text), np.uint64)
    for i in range(width):
        words[: len(text) - i] |= text[i:].astype(np.uint64) << np.uint64(8 * (width - 1 - i))
    order = np.argsort(groups)
    new = np.diff(groups[order], prepend=-1) != 0
    for depth in range(0, LENGTH, width):
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        run, mine = np.cumsum(new[open_]), order[open_]
        # the last word starts early, so that it ends with the string
        keys = run.astype(np.uint64) << np.uint64(8 * width) | words[places[mine] + min(depth, LENGTH - width)]
        by_key = np.argsort(keys)
        order[open_] = mine[by_key]
        keys = keys[by_key]
        new[open_[1:]] = keys[1:] != keys[:-1]
    return order, new


def smallest_ids(parts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The smallest id that has each part, and for some parts the smallest id for each string in it.

    ``parts`` are segments. Strings of ``LENGTH`` bytes are looked up one by one only where
    different segments have the same anchor.
    """
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(p, len(number)) for p in parts], np.int64)
    least = np.full(len(number), _LAST)
    np.minimum.at(least, codes, ids)
    text = np.frombuffer(b"".join(number), np.uint8)
    sizes = np.fromiter(map(len, number), np.int64, len(number))
    begins = np.cumsum(sizes) - sizes
    # any string of a segment has the segment's anchor; so has its first
    anchors, offsets = anchors_of(text, begins)
    order = np.argsort(anchors, kind="stable")
    ranked = anchors[order]
    several = np.zeros(len(order), bool)
    equal = ranked[1:] == ranked[:-1]
    several[1:] |= equal
    several[:-1] |= equal
    chosen = order[several]
    counts = sizes[chosen] - LENGTH + 1
    owner = np.repeat(chosen, counts)
    string = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = begins[owner] + string
    # equal strings have their anchor at the same distance
    group = np.unique(anchors[owner], return_inverse=True)[1] * LENGTH + offsets[owner] - string
    order, new = suffix_order(text, places, group)
    found = np.empty(len(places), np.int64)
    if len(order):
        starts = np.flatnonzero(new)
        low = np.minimum.reduceat(least[owner[order]], starts)
        found[order] = np.repeat(low, np.diff(np.append(starts, len(order))))
    return least[codes], _by_part(codes, chosen, counts, found)


def _by_part(codes: np.ndarray, chosen: np.ndarray, counts: np.ndarray, found: np.ndarray) -> dict[int, np.ndarray]:
    ends = np.cumsum(counts)
    of_code = {int(c): found[e - n : e] for c, n, e in zip(chosen, counts, ends)}
    return {i: of_code[c] for i, c in enumerate(codes.tolist()) if c in of_code}


def anchors_of(text: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor hash of the strings at ``begins``, and its distance from there."""
    hashes, offsets = np.empty(len(begins), np.uint64), np.empty(len(begins), np.int64)
    for i in range(0, len(begins), 4096):
        rows = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[begins[i : i + 4096]]
        grams, size = rows.astype(np.uint64) + np.uint64(1), 1
        while size < GRAM:
            grams = grams[:, :-size] * _power(size) + grams[:, size:]
            size *= 2
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        at = (grams >> np.uint64(32)).argmin(axis=1)
        offsets[i : i + 4096], hashes[i : i + 4096] = at, grams[np.arange(len(at)), at]
    return hashes, offsets


def single_strings(parts: Iterable[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    """Distinct strings of ``LENGTH`` bytes, numbered as they first appear, and the number of each one in ``parts``."""
    number: dict[bytes, int] = {}
    codes = [number.setdefault(p[i : i + LENGTH], len(number)) for p in parts for i in range(len(p) - LENGTH + 1)]
    return number, np.array(codes, np.int64)


class _Chunk:
    """The documents of a chunk by ascending id, and their segments."""

    def __init__(self, docs: pa.Table, bits: int):
        self.docs = docs = docs.sort_by("doc_id")
        self.ids = np.asarray(docs["doc_id"].combine_chunks().fill_null(_LAST))
        strings = docs["text"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
        data = strings.buffers()[2]
        self.text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] else np.zeros(0, np.uint8)
        self.ends = offsets[1:] - offsets[0]
        self.first, self.last, anchors = segments(self.text, self.ends)
        self.keys = whole_keys(anchors, bits)
        self.number = docs["chunk"][0].as_py()

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct anchors, each segment's place among them, and how often each occurs."""
        return np.unique(self.keys, return_inverse=True, return_counts=True)

    def repeated(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[bytes, int]]:
        """Segments whose anchor occurs elsewhere too: place, document, code and distinct contents.

        Contents are numbered as they first appear, which is in the smallest document.
        """
        _, places, counts = self.distinct()
        some = np.flatnonzero((shared | (counts > 1))[places])
        data, contents = self.text.tobytes(), {}
        bounds = zip(self.first[some].tolist(), (self.last[some] + LENGTH).tolist())
        codes = np.array([contents.setdefault(data[a:b], len(contents)) for a, b in bounds], np.int64)
        return some, np.searchsorted(self.ends, self.first[some], side="right"), codes, contents

    def variety(self) -> np.ndarray:
        """How many different segments each distinct anchor has."""
        keys, places, _ = self.distinct()
        some, _, codes, _ = self.repeated(np.zeros(len(keys), bool))
        first = np.unique(codes, return_index=True)[1]
        return np.maximum(np.bincount(places[some[first]], minlength=len(keys)), 1)


def remove_repeats(
    docs: DataFrame, carry: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every byte that belongs to a 50-byte string which also begins in a smaller document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the
    remaining bytes; a cut can fall inside a character). Strings are judged on the input.
    Null and empty texts stay empty, texts under 50 bytes stay whole, and rows that share an id
    do not count as smaller than each other. A null id counts as larger than all others. The
    columns named in ``carry`` come back unchanged, as fields of a column ``carried``.
    """
    carried = F.struct(*[F.col(c) for c in carry], F.lit(None).cast("int").alias("_")).alias("carried")
    dealt, bits = in_chunks(
        texts(docs.withColumn("_carried", carried), id_col, text_col, F.col("_carried").alias("carried"))
        .withColumn("doc_id", F.col("doc_id").cast("long")),
        CHUNK_BYTES,
    )
    dealt = dealt.select("chunk", "doc_id", "text", "carried")

    def name_anchors(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, bits)
        keys, variety = chunk.distinct()[0], chunk.variety()
        some, places = by_bucket(keys, bits) if len(keys) else ([0], [slice(0)])  # every chunk gets an answer
        return pa.table({
            "bucket": pa.array(some, pa.int32()),
            "chunk": pa.array([chunk.number] * len(some), pa.int32()),
            "keys": pa.array([pack_keys(keys[p]) for p in places], pa.binary()),
            "variety": pa.array([pack_counts(variety[p]) for p in places], pa.binary()),
        })

    def find_shared(bucket: pa.Table) -> pa.Table:
        keys, sizes = unpack_keys(bucket["keys"].to_pylist())
        _, places, counts = np.unique(keys, return_inverse=True, return_counts=True)
        variety = np.concatenate([unpack_counts(v, n) for v, n in zip(bucket["variety"].to_pylist(), sizes)])
        frequent = np.bincount(places, variety) > MOST_SEGMENTS
        shared = np.split(np.array([counts[places] > 1, frequent[places]]), np.cumsum(sizes)[:-1], axis=1)
        return pa.table({
            "chunk": bucket["chunk"],
            "bucket": bucket["bucket"],
            "size": pa.array(sizes),
            "shared": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary()),
        })

    def unpack_flags(packed: bytes, n: int) -> np.ndarray:
        """For each of ``n`` anchors, whether it occurs elsewhere too, and whether it has very many segments."""
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=2 * n).astype(bool).reshape(2, n)

    def shared_anchors(answers: pa.Table) -> np.ndarray:
        answers = answers.sort_by("bucket")
        parts = zip(answers["shared"].to_pylist(), answers["size"].to_pylist())
        return np.concatenate([unpack_flags(s, n) for s, n in parts], axis=1)

    def send_segments(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, flags = _Chunk(table, bits), shared_anchors(answers)
        some, doc, codes, contents = chunk.repeated(flags[0])
        first = np.unique(codes, return_index=True)[1]
        bucket = bucket_of(chunk.keys[some[first]], bits)
        ids, parts = chunk.ids[doc[first]], list(contents)
        apart = np.flatnonzero(flags[1][chunk.distinct()[1][some[first]]])
        strings, numbers = single_strings(parts[i] for i in apart)
        counts = np.array([len(parts[i]) - LENGTH + 1 for i in apart], np.int64)
        owner = np.repeat(apart, counts)[np.unique(numbers, return_index=True)[1]]
        bucket[apart] = 1 << bits  # no bucket: their strings go instead
        bucket = np.concatenate([bucket, np.array([zlib.crc32(s) >> (32 - bits) for s in strings], np.int64)])
        ids, parts = np.concatenate([ids, ids[owner]]), [*parts, *strings]
        order = np.argsort(bucket, kind="stable")
        order = order[bucket[order] < 1 << bits]
        used, places = runs_of(bucket[order])
        mine = [order[p] for p in places]
        # what is known of the anchors travels along, so that the last step finds the same segments;
        # bucket -1 is not looked up but comes straight back
        rows = {
            "bucket": [*used.tolist(), -1 - chunk.number],
            "chunk": [chunk.number] * (len(used) + 1),
            "codes": [*(m.astype(np.int32).tobytes() for m in mine), None],
            "ids": [*(ids[m].tobytes() for m in mine), None],
            "sizes": [*(np.array([len(parts[i]) for i in m], np.uint8).tobytes() for m in mine), None],
            "parts": [*(b"".join([parts[i] for i in m]) for m in mine), np.packbits(flags).tobytes()],
        }
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        return pa.table({n: pa.array(v, k) for (n, v), k in zip(rows.items(), kinds)})

    def look_up(bucket: pa.Table) -> pa.Table:
        rows = bucket.to_pylist()
        if rows[0]["bucket"] < 0:
            out = [(r["chunk"], None, None, r["parts"], None) for r in rows]
        else:
            parts, counts = [], []
            for r in rows:
                ends = np.cumsum(np.frombuffer(r["sizes"], np.uint8), dtype=np.int64).tolist()
                parts += [r["parts"][a:b] for a, b in zip([0, *ends], ends)]
                counts.append(len(ends))
            least, strings = smallest_ids(parts, np.frombuffer(b"".join(r["ids"] for r in rows), np.int64))
            out, begin = [], 0
            for r, n in zip(rows, counts):
                own = [i for i in range(n) if begin + i in strings]
                single = np.concatenate([strings[begin + i] for i in own]) if own else np.zeros(0, np.int64)
                out.append((r["chunk"], r["codes"], least[begin : begin + n].tobytes(), np.array(own, np.int32).tobytes(), single.tobytes()))
                begin += n
        names = ["chunk", "codes", "least", "own", "single"]
        return pa.table({n: pa.array(c, pa.int32() if n == "chunk" else pa.binary()) for n, c in zip(names, zip(*out))})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, answers = _Chunk(table, bits), answers.to_pylist()
        bits_of = next(r["own"] for r in answers if r["codes"] is None)
        keys, places, _ = chunk.distinct()
        flags = unpack_flags(bits_of, len(keys))
        some, doc, codes, contents = chunk.repeated(flags[0])
        apart = flags[1][places[some[np.unique(codes, return_index=True)[1]]]]
        strings, numbers = single_strings(p for p, a in zip(contents, apart) if a)
        sizes = np.fromiter(map(len, [*contents, *strings]), np.int64, len(contents) + len(strings)) - LENGTH + 1
        begins = np.cumsum(sizes) - sizes
        least = np.empty(int(sizes.sum()), np.int64)
        for r in answers:
            if r["codes"] is not None:
                mine = np.frombuffer(r["codes"], np.int32)
                low, own = np.frombuffer(r["least"], np.int64), np.frombuffer(r["own"], np.int32)
                for values, which, counts in (
                    (np.repeat(low, sizes[mine]), mine, sizes[mine]),
                    (np.frombuffer(r["single"], np.int64), mine[own], sizes[mine[own]]),
                ):
                    at = np.repeat(begins[which] - (np.cumsum(counts) - counts), counts) + np.arange(len(values))
                    least[at] = values
        least[np.flatnonzero(np.repeat(apart, sizes[: len(contents)]))] = least[begins[len(contents) :]][numbers]
        counts, low = spread(sizes, least, codes)
        starts = np.repeat(chunk.first[some] - (np.cumsum(counts) - counts), counts) + np.arange(len(low))
        starts = starts[low < np.repeat(chunk.ids[doc], counts)]
        covered = np.zeros(len(chunk.text) + 1, np.int32)
        covered[starts] += 1
        covered[starts + LENGTH] -= 1
        gone = np.cumsum(covered[:-1], dtype=np.int32) > 0
        begins = np.concatenate([[0], chunk.ends[:-1]])
        edge = gone.copy()
        edge[1:] &= ~gone[:-1]
        inner = begins[(begins > 0) & (begins < len(gone))]
        edge[inner] = gone[inner]
        removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, edge))
        left = chunk.ends - removed[chunk.ends]
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(left), [None, pa.py_buffer(np.concatenate([[0], left]).astype(np.int64)), pa.py_buffer(chunk.text[~gone])]
        )
        return pa.table({
            "doc_id": chunk.docs["doc_id"],
            "n_bytes": pa.array(chunk.ends - begins),
            "n_removed": pa.array(removed[chunk.ends] - removed[begins]),
            "n_spans": pa.array(spans[chunk.ends] - spans[begins]),
            "kept": kept.cast(pa.binary()),
            "carried": chunk.docs["carried"].cast(pa.struct([f.with_nullable(True) for f in chunk.docs["carried"].type])),
        })

    kind = dealt.schema["carried"].dataType.simpleString()
    by_chunk = dealt.groupBy("chunk")
    shared = by_chunk.applyInArrow(name_anchors, "bucket int, chunk int, keys binary, variety binary").groupBy("bucket").applyInArrow(
        find_shared, "chunk int, bucket int, size long, shared binary"
    )
    sent = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(
        send_segments, "bucket int, chunk int, codes binary, ids binary, sizes binary, parts binary"
    )
    found = sent.groupBy("bucket").applyInArrow(look_up, "chunk int, codes binary, least binary, own binary, single binary")
    return by_chunk.cogroup(found.groupBy("chunk")).applyInArrow(
        cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, carried {kind}"
    )


def as_text(kept: Column | str) -> Column:
    """Remaining bytes as text, without the parts of characters that were cut."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([v.decode("utf-8", "ignore") for v in values.to_pylist()], pa.string())

    return decode(kept)
