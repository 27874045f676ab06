"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two random places between words and its parts change order behind the marks
``<P>`` (prefix), ``<S>`` (suffix) and ``<M>`` (middle). To find the places, words are counted
chunk by chunk. A rolling hash of the content sets the chunks' borders, so copies and repeated
passages fall into equal chunks, and each worker remembers what it counted in them.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwise.llm.common import texts

#: Least and most bytes of a chunk; a border falls on one in ``2 ** BORDER_BITS`` places between.
LEAST_BYTES, MOST_BYTES, BORDER_BITS = 64, 4096, 9
#: Bytes that the rolling hash covers, a power of two.
HASHED_BYTES = 16
#: Bytes of text that are hashed at once.
BLOCK_BYTES = 1 << 20
#: Bytes of chunks that a worker remembers before it starts anew.
CACHED_BYTES = 32 << 20

_FACTOR = 0x9E3779B1
_RANDOM = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
#: Letters become "a" and all other signs a blank, one byte for each code point.
_SIGNS = bytes(97 if chr(b).isalpha() and b < 128 else 32 for b in range(256))
_INNER_BYTES = bytes(range(128, 192))


class Chunk(NamedTuple):
    """Code points and units of a chunk; a run of letters is one unit, as is any other sign."""

    chars: int
    units: int
    opens: bool  # begins with a letter
    closes: bool  # ends with a letter


def signs(data: bytes) -> bytes:
    return data.translate(_SIGNS, _INNER_BYTES)


def summary(data: bytes) -> Chunk:
    found = signs(data)
    opens = found[:1] == b"a"
    return Chunk(len(found), found.count(b" ") + found.count(b" a") + opens, opens, found[-1:] == b"a")


def border_places(data: bytes) -> list[int]:
    """Places between code points where the hash of the bytes before is small."""
    found, all_bytes = [], np.frombuffer(data, np.uint8)
    for at in range(0, len(data), BLOCK_BYTES):
        first = max(0, at - HASHED_BYTES)
        rolling, width = _RANDOM[all_bytes[first : at + BLOCK_BYTES]], 1
        while width < HASHED_BYTES:
            earlier = rolling[:-width] * np.uint32(pow(_FACTOR, width, 1 << 32))
            rolling[width:] += earlier
            width *= 2
        places = np.flatnonzero(rolling < 1 << (32 - BORDER_BITS)) + first + 1
        found.append(places[(places > at) & (places < len(data))])
    places = np.concatenate(found) if found else np.zeros(0, np.int64)
    return places[all_bytes[places] & 0xC0 != 0x80].tolist()


def chunks(data: bytes) -> list[bytes]:
    """Cut a text at borders that depend on the content around them only."""
    places, start, out = border_places(data), 0, []
    while start < len(data):
        i = bisect_left(places, start + LEAST_BYTES)
        end = min(places[i] if i < len(places) else len(data), start + MOST_BYTES)
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        out.append(data[start:end])
        start = end
    return out


class ChunkMemo:
    """Summaries of the chunks seen, looked up by their whole content."""

    def __init__(self):
        self.known: dict[bytes, Chunk] = {}
        self.held = 0

    def __getitem__(self, data: bytes) -> Chunk:
        found = self.known.get(data)
        if found is None:
            if self.held > CACHED_BYTES:
                self.known.clear()
                self.held = 0
            self.known[data] = found = summary(data)
            self.held += len(data)
        return found


#: One for each worker process.
_MEMO = ChunkMemo()


class UnitCounts:
    """Units of a text up to the end of each chunk."""

    def __init__(self, data: bytes, memo: ChunkMemo):
        self.parts = chunks(data)
        found = [memo[p] for p in self.parts]
        # a run of letters that goes on behind a border counts in the first chunk only
        self.joined = [a.closes and b.opens for a, b in zip([Chunk(0, 0, False, False), *found], found)]
        self.units = [*accumulate(c.units - j for c, j in zip(found, self.joined))]
        self.chars = [0, *accumulate(c.chars for c in found)]

    def total(self) -> int:
        return self.units[-1] if self.units else 0

    def end_of(self, n: int) -> int:
        """Code points in the first ``n`` units."""
        if n >= self.total():
            return self.chars[-1]
        i = bisect_left(self.units, n + 1)  # holds the start of the next unit
        letters = np.frombuffer(signs(self.parts[i]), np.uint8) == 97
        after_letter = np.concatenate([[self.joined[i]], letters[:-1]])
        starts = np.flatnonzero(~(letters & after_letter))
        return self.chars[i] + int(starts[n - (self.units[i - 1] if i else 0)])


@F.arrow_udf(StructType([StructField(n, LongType()) for n in ("units", "prefix", "middle")]))
def cut_places(strings: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Units of each text, and the code points of its first two parts for two random numbers."""
    out = []
    for data, *draws in zip(strings.cast(pa.binary()).to_pylist(), first.to_pylist(), second.to_pylist()):
        counts = UnitCounts(data, _MEMO)
        units = counts.total()
        start, end = (counts.end_of(n) for n in sorted(d % (units + 1) for d in draws))
        out.append((units, start, end - start))
    columns = zip(*out) if out else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["units", "prefix", "middle"])


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Rearrange ``percent`` of the documents, ``suffix_first`` in a hundred of them with the suffix in front.

    Returns ``doc_id``, ``n`` (units: runs of letters A-Z and single other signs), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``. Forms are ``psm`` (prefix, suffix, middle),
    ``spm`` and ``plain``, the unchanged text. Texts that are null or empty or hold one of the
    marks stay plain, with null in both lengths.

    Places and forms depend on ``seed`` and ``doc_id`` only, so repeated rows give equal results;
    a null id counts as an empty one. Texts may be of any length. Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    text = F.col("text")
    plain = (text == "") | text.contains("<P>") | text.contains("<S>") | text.contains("<M>") | (F.col("draw2") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    found = texts(docs).select("doc_id", "text", *draws).withColumn("cut", cut_places("text", "draw0", "draw1")).withColumn("form", form)
    prefix = F.substr(text, F.lit(1), F.col("cut.prefix"))
    middle = F.substr(text, F.col("cut.prefix") + 1, F.col("cut.middle"))
    suffix = F.substr(text, F.col("cut.prefix") + F.col("cut.middle") + 1)
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
        .otherwise(F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
    )
    cut = F.when(F.col("form") != "plain", F.col("cut"))
    return found.select(
        "doc_id",
        F.col("cut.units").alias("n"),
        "form",
        cut["prefix"].alias("prefix_chars"),
        cut["middle"].alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    whole, form = F.col(output), F.col(form)
    second = F.when(form == "psm", F.locate("<S>", whole, 4)).otherwise(F.locate("<P>", whole, 4))
    third = F.locate("<M>", whole, 4)
    a, b, c = F.substr(whole, F.lit(4), second - 4), F.substr(whole, second + 3, third - second - 3), F.substr(whole, third + 3)
    return F.when(form == "plain", whole).when(form == "psm", F.concat(a, c, b)).otherwise(F.concat(b, c, a))


def infilling_digests(docs: DataFrame) -> DataFrame:
    """``fill_in_middle`` with digests of the output and of the text restored from it."""
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )
