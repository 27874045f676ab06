"""Scores of texts under a word bigram model with deleted interpolation.

The probability of a word mixes its maximum-likelihood estimates after the previous word and
on its own with an even share for every word. The weights depend on how often the previous
word occurs: contexts of similar frequency share a bucket. Expectation maximisation learns
them from held-out counts: every chunk of the corpus is predicted with counts from which its
own are deleted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.chunks import by_bucket, in_chunks, pack_counts, pack_keys, unpack_counts, unpack_keys, whole_keys
from tickwise.llm.common import crc_mod, list_array, map_batches, split_words, texts, write_and_read

_END = np.uint64(0x9E3779B97F4A7C15)
#: Steps per doubling when counts are put in classes for the estimation of the weights.
STEPS = 4
#: Text in a chunk; larger chunks send fewer keys, as words repeat, and take more memory.
CHUNK_BYTES = 10_000_000


def token_keys(strings: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens per text, and the keys of every token and of every pair of it and the one before.

    Tokens are words in lower case (A to Z only) and one end for each text. The first token
    of a text has no pair; its key there is 0.
    """
    counts, codes, words = split_words(pc.ascii_lower(strings))
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False)) if len(words) else np.zeros(0, np.uint64)
    sizes = counts + 1
    ends = np.cumsum(sizes)
    flow = np.empty(int(sizes.sum()), np.uint64)
    is_end = np.zeros(len(flow), bool)
    is_end[ends - 1] = True
    flow[is_end], flow[~is_end] = _END, hashes[codes]
    pairs = np.zeros_like(flow)
    x = flow[:-1] * np.uint64(0xD6E8FEB86659FD93) ^ flow[1:]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    pairs[1:] = x ^ (x >> np.uint64(32))
    pairs[ends - sizes] = 0
    return sizes, whole_keys(flow, bits), whole_keys(pairs, bits)


def distinct_keys(docs: pa.Table, bits: int):
    """Sorted distinct keys of a chunk, their counts in texts to learn from, and each token's two places."""
    sizes, words, pairs = token_keys(docs["text"].combine_chunks(), bits)
    learned = np.repeat(np.asarray(docs["learn"]), sizes)
    keys, places = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    own = np.bincount(places[np.concatenate([learned, learned])], minlength=len(keys))
    return sizes, keys, own, places[: len(words)], places[len(words) :], pairs != 0


def corpus_counts(docs: DataFrame, learn) -> DataFrame:
    """How often every token, and every token after the one before it, occurs in the corpus.

    One row per document (``doc_id``, ``learn``, ``words``, ``pairs``), and rows with a null
    ``words`` whose ``classes`` and ``sizes`` hold the held-out counts of a chunk by class.
    """
    dealt, bits = in_chunks(texts(docs), CHUNK_BYTES)
    dealt = dealt.select("chunk", "doc_id", "text", learn.alias("learn"))
    kind = dealt.schema["doc_id"].dataType.simpleString()

    def ask(chunk: pa.Table) -> pa.Table:
        _, keys, own, *_ = distinct_keys(chunk, bits)
        some, places = by_bucket(keys, bits)
        return pa.table({
            "bucket": pa.array(some, pa.int32()),
            "chunk": pa.array([chunk["chunk"][0].as_py()] * len(some), pa.int32()),
            "keys": pa.array([pack_keys(keys[p]) for p in places], pa.binary()),
            "own": pa.array([pack_counts(own[p]) for p in places], pa.binary()),
        })

    def answer(bucket: pa.Table) -> pa.Table:
        keys, sizes = unpack_keys(bucket["keys"].to_pylist())
        own = np.concatenate([unpack_counts(o, n) for o, n in zip(bucket["own"].to_pylist(), sizes)])
        _, places = np.unique(keys, return_inverse=True)
        total = np.bincount(places, own).astype(np.int64)[places]
        parts = np.split(total, np.cumsum(sizes)[:-1])
        return pa.table({
            "chunk": bucket["chunk"],
            "bucket": bucket["bucket"],
            "size": pa.array(sizes),
            "total": pa.array([*map(pack_counts, parts)], pa.binary()),
        })

    def finish(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, keys, own, words, pairs, has_pair = distinct_keys(chunk, bits)
        answers = answers.sort_by("bucket")
        total = np.concatenate([unpack_counts(t, n) for t, n in zip(answers["total"].to_pylist(), answers["size"].to_pylist())])
        rest = total - own
        after = np.where(has_pair, total[pairs], 0)
        context = np.where(has_pair, np.concatenate([[0], rest[words][:-1]]), 0)
        learned = np.repeat(np.asarray(chunk["learn"]), sizes)
        held = [context, np.where(has_pair, rest[pairs], 0), rest[words]]
        classes = sum(count_class(h[learned]) << s for h, s in zip(held, (20, 10, 0)))
        classes, numbers = np.unique(classes, return_counts=True)
        n = len(chunk)
        none, more = pa.nulls(1, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64()))
        return pa.table({
            "doc_id": pa.chunked_array([chunk["doc_id"].combine_chunks(), pa.nulls(1, chunk["doc_id"].type)]),
            "learn": pa.chunked_array([chunk["learn"].combine_chunks(), pa.nulls(1, pa.bool_())]),
            "words": pa.chunked_array([list_array(sizes, total[words]), none]),
            "pairs": pa.chunked_array([list_array(sizes, after), none]),
            "classes": pa.chunked_array([more, list_array([len(classes)], classes)]),
            "sizes": pa.chunked_array([more, list_array([len(numbers)], numbers)]),
        })

    asked = dealt.groupBy("chunk").applyInArrow(ask, "bucket int, chunk int, keys binary, own binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "chunk int, bucket int, size long, total binary")
    fields = f"doc_id {kind}, learn boolean, " + ", ".join(f"{c} array<long>" for c in ("words", "pairs", "classes", "sizes"))
    both = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(finish, fields)
    return write_and_read(both, "word-counts")


def count_class(counts: np.ndarray) -> np.ndarray:
    """Class of each count: small ones have their own, larger ones share it with their neighbours."""
    return np.round(STEPS * np.log2(counts + 1.0)).astype(np.int64)


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """Bucket of contexts of similar frequency, one for each doubling."""
    return np.round(np.log2(counts + 1.0)).astype(np.int64)


def mixture_weights(classes: np.ndarray, sizes: np.ndarray, tokens: int, distinct: int, rounds: int = 200) -> np.ndarray:
    """Weights of the pair, word and even estimates for every bucket, by expectation maximisation."""
    context, after, word = (np.exp2((classes >> s & 1023) / STEPS) - 1 for s in (20, 10, 0))
    parts = np.column_stack([
        np.minimum(1, after / np.maximum(context, 1)), np.minimum(1, word / max(tokens, 1)), np.full(len(classes), 1 / (distinct + 1))
    ])
    bucket = context_bucket(context)
    weights = np.full((64, 3), 1 / 3)
    for _ in range(rounds):
        share = parts * weights[bucket]
        share *= (sizes / share.sum(axis=1))[:, None]
        total = np.full((64, 3), 0.1)  # every estimate keeps a little weight
        np.add.at(total, bucket, share)
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def score_documents(docs: DataFrame, held_out=None) -> DataFrame:
    """Log-10 probability of every text under the interpolated model and under add-one word counts.

    The model learns from all rows but those for which the column ``held_out`` is true (by
    default a seventh of all ids). Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens that occur in what was learned from), ``train_tokens``, ``base_score`` and
    ``score``. Null and empty texts consist of their end; repeated rows count each.
    """
    held_out = crc_mod("doc_id", 7) == 2 if held_out is None else held_out
    table = corpus_counts(docs, ~F.coalesce(held_out, F.lit(False)))
    rows = table.where("words is not null").select("doc_id", "learn", "words", "pairs")

    def tokens_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.asarray(batch.column(0).flatten())
        return pa.record_batch([pa.array([len(counts)]), pa.array([float((1 / counts).sum())])], ["tokens", "distinct"])

    # a word that occurs c times adds 1/c at each of its places, which makes 1 for every distinct word
    found = map_batches(rows.where("learn").select("words"), tokens_of, "tokens long, distinct double").agg(F.sum("tokens"), F.sum("distinct")).first()
    tokens, distinct = found[0] or 0, round(found[1] or 0)
    held = (
        table.where("classes is not null").select(F.explode(F.arrays_zip("classes", "sizes")).alias("x"))
        .groupBy("x.classes").agg(F.sum("x.sizes").alias("n")).orderBy("classes").toArrow()
    )
    weights = mixture_weights(np.asarray(held["classes"]), np.asarray(held["n"], np.float64), tokens, distinct)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, pairs = (np.asarray(batch.column(i).flatten()) for i in (2, 3))
        sizes = np.diff(np.asarray(batch.column(2).offsets))
        starts = np.cumsum(sizes) - sizes
        context = np.concatenate([[0], words[:-1]])
        context[starts] = 0
        w = weights[context_bucket(context)]
        p = w[:, 0] * pairs / np.maximum(context, 1) + w[:, 1] * words / max(tokens, 1) + w[:, 2] / (distinct + 1)
        base = np.log10((words + 1) / (tokens + distinct + 1))
        return pa.record_batch({
            "doc_id": batch.column(0),
            "held_out": pc.invert(batch.column(1)),
            "n_tokens": pa.array(sizes, pa.int64()),
            "n_known": pa.array(np.add.reduceat((words > 0).astype(np.int64), starts)),
            "train_tokens": pa.array(np.full(len(sizes), tokens)),
            "base_score": pa.array(np.add.reduceat(base, starts)),
            "score": pa.array(np.add.reduceat(np.log10(p), starts)),
        })

    kind = rows.schema["doc_id"].dataType.simpleString()
    fields = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_batches(rows, score, f"doc_id {kind}, {fields}")
