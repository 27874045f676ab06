"""Documents that share most of their word n-grams: MinHash banding, then exact verification.

Band and row counts follow from the recall wanted at the threshold. Only band hashes are
shuffled to find candidates; their full n-gram sets are then compared in blocks, so every
link that is reported is exact.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.common import map_batches, split_words, texts, write_and_read
from tickwise.llm.links import compare_in_blocks, connected_components, shared_counts

BLOCK_ROWS = 512


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes so that sets at the threshold meet in one with the given probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(strings: pa.Array, n: int = 5) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of every text's word n-grams.

    A text with fewer words is a single n-gram; one without words has none.
    """
    counts, codes, words = split_words(strings)
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False)) if len(words) else np.zeros(0, np.uint64)
    flow, ends = hashes[codes], np.cumsum(counts)
    size = max(0, len(flow) - n + 1)
    grams = np.full(size, n, np.uint64)
    for i in range(n):
        grams = _mix(grams * np.uint64(31) + flow[i : i + size])
    sets = []
    for count, end in zip(counts, ends):
        if count >= n:
            sets.append(np.unique(grams[end - count : end - n + 1]))
        elif count:
            short = np.full(1, count, np.uint64)
            for word in flow[end - count : end]:
                short = _mix(short * np.uint64(31) + word)
            sets.append(short)
        else:
            sets.append(grams[:0])
    return sets


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One row of band hashes for each set; sets must not be empty."""
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    grams = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(lengths) - lengths
    turns = np.random.default_rng(3).integers(1, 2**32, (bands * rows, 2), dtype=np.uint32)
    out = np.empty((len(sets), bands), np.uint64)
    turned = np.empty_like(grams)
    for band in range(bands):
        key = np.full(len(sets), band + 1, np.uint64)
        for turn, shift in turns[band * rows : (band + 1) * rows]:
            np.bitwise_xor(grams, shift, out=turned)
            turned *= turn | np.uint32(1)
            turned ^= turned >> np.uint32(15)
            turned *= np.uint32(0x2C1B3C6D)
            key = _mix(key * np.uint64(31) + np.minimum.reduceat(turned, starts))
        out[:, band] = key
    return out


def ngram_links(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.9999,
    rows: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For every document: how many others have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``class_id`` (smallest id reachable by such links) and ``n_links``, one
    row per id. Documents with equal n-gram sets are compared once and counted as often as they
    occur. Null, empty and blank texts have no n-grams and link with nothing. Rows with a null id
    are left out; rows that share an id count as one document each, with one result.
    """
    bands = bands_for(threshold, recall, rows)
    source = texts(docs, id_col, text_col).select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = ngram_sets(batch.column(1), n)
        some = [i for i, s in enumerate(sets) if len(s)]
        keys: list = [None] * len(sets)
        if some:
            for i, key in zip(some, band_hashes([sets[i] for i in some], bands, rows).view(np.int64)):
                keys[i] = key
        digests = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
        return pa.record_batch(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "digest", "bands"]
        )

    signed = write_and_read(map_batches(source, sign, "doc_id long, digest binary, bands array<long>"), "signatures")
    classes = write_and_read(
        signed.where("digest is not null").groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("weight"), F.first("bands").alias("bands")
        ),
        "equal-sets",
    )
    keyed = classes.select("id", F.explode("bands").alias("key"))
    first = keyed.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(keyed.join(first, "key").where("id <> first").select("id", "first"))
    chosen = classes.select("id", "weight").join(clusters, "id").withColumnRenamed("component", "cell")

    def sets_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = pa.array([s.tobytes() for s in ngram_sets(batch.column(3), n)], pa.binary())
        return pa.record_batch([*batch.columns[:3], sets], ["cell", "id", "weight", "grams"])

    members = source.join(chosen, source["doc_id"] == chosen["id"]).select("cell", "id", "weight", "text").dropDuplicates(["id"])
    members = map_batches(members, sets_of, "cell long, id long, weight long, grams binary")

    def links(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        a, b = ([np.frombuffer(x, np.uint64) for x in t["grams"].to_pylist()] for t in (left, right))
        shared = shared_counts(a, b)
        either = np.add.outer([len(x) for x in a], [len(x) for x in b]) - shared
        return np.nonzero(shared / np.maximum(either, 1) >= threshold)

    counts, edges = compare_in_blocks(write_and_read(members, "ngram-sets"), BLOCK_ROWS, links)
    found = classes.join(counts, "id", "left").join(connected_components(edges), "id", "left").select(
        "digest", "id", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component"
    )
    return signed.select("doc_id", "digest").join(found, "digest", "left").select(
        "doc_id",
        F.coalesce("component", "id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
