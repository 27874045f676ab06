"""Near-duplicate vectors: spherical k-means cells, cosine products in blocks within each cell.

Two linked vectors meet in the cell that holds the point midway between them. So every vector
also joins the cells beyond its near borders. How near follows from the threshold: each of the
two lies ``sqrt((1 - t) / 2)`` from that point, in a direction of its own, which moves it across
a border by that length over the square root of the dimension, typically. ``margin`` times as
much is allowed for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.common import list_array, map_batches, write_and_read
from tickwise.llm.links import connected_components, shared_counts, star_edges

#: Sampled vectors for each cell when the cells are fitted, and rounds of fitting.
SAMPLE_PER_CELL, ROUNDS = 100, 10
BLOCK_ROWS = 2048


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of length 1 in double precision; shorter ones are filled up with zeros."""
    sizes = np.diff(np.asarray(vectors.offsets))
    flat = np.asarray(vectors.flatten(), np.float64)
    out = np.zeros((len(sizes), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)  # squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors."""
    rng = np.random.default_rng(5)
    centres = x[rng.choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(ROUNDS):
        home = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def effective_dimension(x: np.ndarray) -> float:
    """Number of directions that unit vectors spread over; at most that of their components."""
    return 1 / np.square(x.T @ x / len(x)).sum()


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one, filled up with zeros."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def compare_cells(placed: DataFrame, threshold: float) -> DataFrame:
    """Compare the vectors of each cell, block by block; each pair counts in its first shared cell.

    ``placed`` has ``id``, ``weight``, ``cells`` (array) and ``v``. Returns rows of two kinds:
    ``id, n_links`` to be summed, and edges ``id, other`` that connect what is linked. No pairs
    leave a task, and no task holds more than two blocks, however large a cell is.
    """
    # one row per cell, and the cells are as few as the centres that every task has already
    blocks = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    members = placed.select("*", F.explode("cells").alias("cell")).join(F.broadcast(blocks), "cell")
    members = members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = members.select(
        "cell", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "own", "id", "weight", "cells", "v"
    )

    def compare(unit: pa.Table) -> pa.Table:
        cell, a, b = (unit[c][0].as_py() for c in ("cell", "a", "b"))
        own = np.asarray(unit["own"])
        sides = [unit.take(pa.array(np.flatnonzero(own == side))) for side in (a, b)]
        ids, others = (np.asarray(t["id"]) for t in sides)
        linked = np.zeros((len(ids), len(others)), bool)
        if linked.size:
            x, y = same_width(*(unit_rows(t["v"].combine_chunks()) for t in sides))
            linked = (x @ y.T >= threshold) & (ids[:, None] != others)
        rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if len(rows):
            earlier = [
                [np.array([c for c in cells if c < cell], np.int64) for cells in t["cells"].take(pa.array(at)).to_pylist()]
                for t, at in zip(sides, (rows, columns))
            ]
            linked[np.ix_(rows, columns)] &= shared_counts(*earlier) == 0
        counts = [(ids, linked @ np.asarray(sides[1]["weight"]))]
        if a != b:
            counts.append((others, np.asarray(sides[0]["weight"]) @ linked))
        left, right = np.nonzero(linked)
        nodes, roots = star_edges(left, right + len(ids), np.concatenate([ids, others]))
        found = [(i[n > 0], n[n > 0]) for i, n in counts]
        n_found = sum(len(i) for i, _ in found)
        return pa.table({
            "id": np.concatenate([*(i for i, _ in found), nodes]),
            "n_links": pa.array([*np.concatenate([n for _, n in found]).tolist(), *[None] * len(nodes)], pa.int64()),
            "other": pa.array([*[None] * n_found, *roots.tolist()], pa.int64()),
        })

    return units.groupBy("cell", "a", "b").applyInArrow(compare, "id long, n_links long, other long")


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, margin: float = 4.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links between vectors with a cosine of at least ``threshold``, and one kept vector per group.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id reachable by links) and ``kept``, one row per input row. Vectors that are null, empty or
    zero, or hold a null or a value that is not finite, link with nothing, and so do rows without
    an id. Equal vectors are compared once and counted as often as they occur.

    With the default ``margin`` a link is missed in rare cases; the square root of the dimension
    finds every link, at the cost of more comparisons.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"))
    sound = F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0),
        F.lit(False),
    )
    groups = write_and_read(
        rows.where(sound).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")),
        "vectors",
    )
    n = groups.count()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    cells = max(1, round(n**0.5 / 4))
    sample = groups.orderBy(F.xxhash64("id")).limit(cells * SAMPLE_PER_CELL).select("v").toArrow()
    sample = unit_rows(sample["v"].combine_chunks())
    reach = min(1.0, margin / effective_dimension(sample) ** 0.5) * ((1 - threshold) / 2) ** 0.5
    shared = vectors.sparkSession.sparkContext.broadcast(spherical_kmeans(sample, cells))

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        x, centres = same_width(unit_rows(batch.column(2)), shared.value)
        near = x @ centres.T
        home = near.argmax(axis=1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T))
        row, cell = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * apart)
        return pa.record_batch(
            [*batch.columns, list_array(np.bincount(row, minlength=len(x)), cell.astype(np.int32))], ["id", "weight", "v", "cells"]
        )

    kind = groups.schema["v"].dataType.simpleString()
    placed = map_batches(groups.select("id", "weight", "v"), assign, f"id long, weight long, v {kind}, cells array<int>")
    links = write_and_read(compare_cells(write_and_read(placed, "cells"), threshold), "links")
    counts = links.where("n_links is not null").groupBy("id").agg(F.sum("n_links").alias("n_links"))
    edges = links.where("other is not null").select("id", "other")
    found = groups.join(counts, "id", "left").join(connected_components(edges), "id", "left").select(
        "v",
        (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = rows.where(sound).join(found, "v", "left").select("vec_id", "n_links", "component_id")
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component_id"))
    return linked.union(alone).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
