"""Shards of nearly equal size that never separate equal texts.

Equal texts form an atomic group. Groups are ordered by the digest of their text, and the
order is cut into contiguous shards: a binary search finds the smallest capacity for which
a greedy pass needs no more shards than there are, and the cuts of that pass are used.
Groups larger than an even share come first in the order and get shards of their own.

The order may be far too long for one machine, so the search runs on sums over ranges of
digests. At first it may cut a range of several groups anywhere, which never needs a larger
capacity than whole groups do. Then only the ranges that hold a cut are split, and the search
runs again, until every cut lies between two groups. Each level is one aggregation; the first
returns 4096 ranges at most, the others 256 for each shard, however large a group is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F, Window

from tickwise.llm.common import texts, write_and_read

#: Hex digits of the digest that name the first ranges, and digits added at each level.
FIRST_DIGITS, MORE_DIGITS = 3, 2
#: Rows that one window partition numbers, about.
ROWS_PER_BUCKET = 200_000


def greedy_cuts(ends: np.ndarray, capacity: int, shards: int, whole: np.ndarray | None = None) -> list[int] | None:
    """Index at which each shard ends when filled up to ``capacity`` in order, or None.

    ``ends`` holds the running total of the sizes. Where ``whole`` is false, a size may be
    divided between shards; the index is then that of the divided size. None means that
    ``shards`` are too few.
    """
    cuts, filled, total = [], 0, int(ends[-1]) if len(ends) else 0
    for _ in range(shards):
        if filled == total:
            break
        stop = int(np.searchsorted(ends, filled + capacity, side="right"))
        if stop == len(ends) or whole is None or whole[stop]:
            full = int(ends[stop - 1]) if stop else 0
            if full == filled:
                return None  # a single size exceeds the capacity
            filled = full
        else:
            filled += capacity
        cuts.append(stop)
    return cuts if filled == total else None


def smallest_capacity(sizes: np.ndarray, shards: int, whole: np.ndarray | None = None) -> int:
    """The least capacity for which the greedy pass needs at most ``shards``."""
    ends = np.cumsum(sizes)
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards, whole) is None:
            low = middle + 1
        else:
            high = middle
    return low


def find_boundaries(groups: DataFrame, shards: int) -> list[str]:
    """Digest prefixes at which a new shard begins. ``groups``: ``digest``, ``size``."""

    def sums(name: Column) -> list[tuple[str, int, bool]]:
        named = groups.select(name.alias("name"), "size").where("name is not null")
        rows = named.groupBy("name").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
        return [(r["name"], r["size"], r["n"] == 1) for r in rows]

    ranges = sorted(sums(F.substring("digest", 1, FIRST_DIGITS)))
    while ranges:
        sizes, whole = np.array([r[1] for r in ranges], np.int64), np.array([r[2] for r in ranges])
        cuts = greedy_cuts(np.cumsum(sizes), smallest_capacity(sizes, shards, whole), shards, whole)[:-1]
        split = {ranges[i][0] for i in cuts if not whole[i]}
        if not split:
            return [ranges[i][0] for i in cuts]
        parts = [
            F.when(F.substring("digest", 1, n).isin([x for x in split if len(x) == n]), F.substring("digest", 1, n + MORE_DIGITS))
            for n in {len(x) for x in split}
        ]
        ranges = sorted([r for r in ranges if r[0] not in split] + sums(F.coalesce(*parts)))
    return []


def own_shards(groups: DataFrame, shards: int) -> list[str]:
    """Digests of the groups that exceed an even share of what the other shards hold."""
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.orderBy(F.desc("size"), "digest").limit(shards - 1).collect()
    found = []
    for r in large:
        if r["size"] * (shards - len(found)) <= total:
            break
        found.append(r["digest"])
        total -= r["size"]
    return found


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row in one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; a null text has none),
    ``text_crc32``, ``digest``, ``shard`` and ``slot``, the row's place in its shard, gapless
    from 0. Equal texts, null and empty ones included, share a shard. Repeated rows get a
    slot each; an empty table gives no rows.
    """
    rows = write_and_read(
        texts(docs, id_col, text_col).select(
            "doc_id",
            (F.octet_length("text") + F.lit(1)).cast("long").alias("size"),
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
            F.sha2("text", 256).alias("digest"),
        ),
        "shard-sizes",
    )
    groups = write_and_read(rows.groupBy("digest").agg(F.sum("size").alias("size")), "shard-groups")
    alone = own_shards(groups, shards)
    rest = groups.where(~F.col("digest").isin(alone)) if alone else groups
    starts = find_boundaries(rest, shards - len(alone))

    shard = F.lit(len(alone))
    for name in starts:
        shard = shard + (F.col("digest") >= name).cast("int")
    for i, digest in enumerate(alone):
        shard = F.when(F.col("digest") == digest, i).otherwise(shard)
    buckets = rows.count() // (shards * ROWS_PER_BUCKET) + 16
    placed = rows.select(
        "*", shard.cast("int").alias("shard"), F.pmod(F.xxhash64("doc_id", "digest"), F.lit(buckets)).alias("bucket")
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "digest")) - 1
    return placed.join(first, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "digest", "shard", (place + F.col("first")).cast("long").alias("slot")
    )
