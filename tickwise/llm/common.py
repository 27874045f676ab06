"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickwise.session import new_work_dir, read_table, shared_dir

#: Rows handed to a Python worker at once; keeps batches of long texts small.
ROWS_PER_BATCH = 1000


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table below ``root``."""
    return read_table(spark, root, "documents")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> DataFrame:
    """``doc_id``, ``text`` and ``more`` only; a null text counts as the empty text.

    Whatever other columns the input has are left behind here, so their names
    cannot clash with those of an operator's result.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)


def bounded_sample(rows: DataFrame, chosen: DataFrame, max_rows: int) -> DataFrame:
    """Rows whose ``doc_id`` is among ``max_rows`` ids of ``chosen``, taken in the order of a hash.

    The ids are few enough to be sent to every task, so the texts are filtered where they are read.
    """
    few = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return rows.join(F.broadcast(few), "doc_id")


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield fn(batch)

    return df.mapInArrow(run, schema)


def list_array(lengths, values: np.ndarray) -> pa.ListArray:
    """An Arrow list column from the length of each list and all values in a row."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def split_words(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space: words per text, each word's code, and the distinct words."""
    lists = pc.ascii_split_whitespace(strings)
    words = lists.flatten()
    counts = np.diff(np.asarray(lists.offsets))
    if len(words) and len(kept := np.flatnonzero(np.asarray(pc.binary_length(words)))) < len(words):
        owner = np.repeat(np.arange(len(counts)), counts)[kept]  # blanks at either end leave empty words
        words, counts = words.take(pa.array(kept)), np.bincount(owner, minlength=len(counts))
    coded = words.dictionary_encode()
    return counts, np.asarray(coded.indices), coded.dictionary


def spread(lengths: np.ndarray, values: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the lists numbered by ``codes``; all lists lie in ``values``, one after the other."""
    starts = np.cumsum(lengths) - lengths
    sizes = lengths[codes]
    ends = np.cumsum(sizes)
    at = np.repeat(starts[codes] - (ends - sizes), sizes)
    at += np.arange(len(at))
    return sizes, values[at]


def group_sums(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``sizes`` over consecutive groups of ``counts`` elements; empty groups give 0."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Cuts the lineage, so a lost executor never causes more than one step to run
    again, and what was found once is the same wherever it is used.
    """
    path = f"{new_work_dir(df.sparkSession, name)}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_mod(id_col: str | Column, mod: int) -> Column:
    """Remainder of the CRC-32 of the id's decimal text, used to set rows aside."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(col.cast("string").cast("binary")) % mod


__all__ = [
    "ROWS_PER_BATCH",
    "bounded_sample",
    "crc_mod",
    "documents",
    "group_sums",
    "list_array",
    "map_batches",
    "shared_dir",
    "split_words",
    "spread",
    "texts",
    "write_and_read",
]
