"""Links within large groups: comparison in blocks of bounded size, and connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.common import write_and_read

#: Columns of the incidence matrix that are multiplied at a time.
COLUMNS = 8192


def star_edges(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked id with the smallest id it is connected to; ``a`` and ``b`` are places in ``ids``.

    Says as much about what is connected as all the pairs, in one row for each id at most.
    """
    if not len(a):
        return ids[:0], ids[:0]
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    first = np.unique(ids[order], return_index=True)[1]
    same = np.zeros(len(ids), np.int64)
    same[first] = first
    label = np.maximum.accumulate(same)  # equal ids are one node
    x, y = label[rank[a]], label[rank[b]]
    while True:
        low = np.minimum(label[x], label[y])
        if (low == label[x]).all() and (low == label[y]).all():
            break
        np.minimum.at(label, label[x], low)
        np.minimum.at(label, label[y], low)
        label = label[label]
    nodes = np.unique(np.concatenate([x, y]))
    nodes = nodes[label[nodes] != nodes]
    return ids[order][nodes], ids[order][label[nodes]]


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left with every right set."""
    sizes_a, sizes_b = (np.fromiter(map(len, s), np.int64, len(s)) for s in (left, right))
    a, b = np.concatenate(left), np.concatenate(right)
    both = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)))
    owner_a, owner_b = np.repeat(np.arange(len(left)), sizes_a), np.repeat(np.arange(len(right)), sizes_b)
    if not len(both):
        return out

    def incidence(grams: np.ndarray, owner: np.ndarray):
        at = np.minimum(np.searchsorted(both, grams), len(both) - 1)
        known = both[at] == grams
        at, owner = at[known], owner[known]
        order = np.argsort(at, kind="stable")
        return at[order], owner[order]

    (at_a, owner_a), (at_b, owner_b) = incidence(a, owner_a), incidence(b, owner_b)
    for start in range(0, len(both), COLUMNS):
        width = min(COLUMNS, len(both) - start)
        parts = []
        for at, owner, rows in ((at_a, owner_a, len(left)), (at_b, owner_b, len(right))):
            i, j = np.searchsorted(at, [start, start + width])
            part = np.zeros((rows, width), np.float32)
            part[owner[i:j], at[i:j] - start] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T
    return out


def compare_in_blocks(
    members: DataFrame, block_rows: int, links: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]]
) -> tuple[DataFrame, DataFrame]:
    """Compare all members of each cell with each other, ``block_rows`` by ``block_rows`` at a time.

    ``members`` has ``cell``, ``id`` (long), ``weight`` (long) and what ``links`` reads.
    ``links`` gets two blocks and returns the places of the linked rows in each.

    Returns ``id, n_links`` (the summed weights of the other members linked with it) and the
    edges ``id, other`` that connect what is linked. No pairs leave a task, and no task holds
    more than two blocks, however large a cell is.
    """
    blocks = members.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    placed = members.join(blocks, "cell").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = [c for c in members.columns if c != "cell"]
    asks = placed.select("cell", F.col("own").alias("a"), every.alias("b"), F.lit(True).alias("asks"), *rows)
    told = placed.select("cell", every.alias("a"), F.col("own").alias("b"), F.lit(False).alias("asks"), *rows)

    def compare(unit: pa.Table) -> pa.Table:
        asks = np.asarray(unit["asks"])
        left, right = (unit.take(pa.array(np.flatnonzero(x))) for x in (asks, ~asks))
        a, b = links(left, right) if len(left) and len(right) else (np.zeros(0, np.int64),) * 2
        ids, others = np.asarray(left["id"]), np.asarray(right["id"])
        apart = ids[a] != others[b]
        a, b = a[apart], b[apart]
        counts = np.bincount(a, np.asarray(right["weight"])[b], len(ids)).astype(np.int64)
        some = np.flatnonzero(counts)
        nodes, roots = star_edges(a, b + len(ids), np.concatenate([ids, others]))
        return pa.table({
            "id": np.concatenate([ids[some], nodes]),
            "n_links": pa.array([*counts[some].tolist(), *[None] * len(nodes)], pa.int64()),
            "other": pa.array([*[None] * len(some), *roots.tolist()], pa.int64()),
        })

    found = write_and_read(
        asks.unionByName(told).groupBy("cell", "a", "b").applyInArrow(compare, "id long, n_links long, other long"), "links"
    )
    counts = found.where("n_links is not null").groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return counts, found.where("other is not null").select("id", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id that ``edges`` (two long columns) names.

    Alternates two steps: every node's larger neighbours, then its smaller ones, are linked to
    the smallest node known to it. The number of edges never grows, and a component turns into
    a star around its smallest id after a few rounds. Nothing is gathered in one place.
    """
    now = edges.toDF("u", "v").where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    now, before = write_and_read(now.distinct(), "components"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = now.union(now.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        rest = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = write_and_read(rest.union(low).distinct(), "components")
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).union(now.select("v", "v").distinct())
