"""Benchmark passages in training documents, found by winnowing.

Texts are compared by hashes of short runs of words. Of every window of such hashes only
the smallest is kept as a fingerprint, so two texts that share a long enough run of words
always share a fingerprint, while most hashes are never stored or joined. Documents that
share one are then looked at again: where the fingerprint stands, the words around it are
compared in full. All steps are built-in expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tickwise.llm.common import texts, write_and_read

#: Words in the runs that are hashed; shorter passages are hashed whole.
RUN_WORDS = 4
#: What stands between words: all ASCII characters but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; other letters stay as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def widen(df: DataFrame, column: str, size: int, join: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace every element of an array by ``join`` over ``size`` neighbours, itself the first of them.

    Each step joins elements that stand for neighbours already, so few steps are needed. The
    last ``size - 1`` elements go; a shorter array becomes empty.
    """
    width = 1
    while width < size:
        shift = min(width, size - width)  # what two elements stand for may overlap
        df = df.withColumn(column, F.zip_with(column, F.slice(column, shift + 1, F.size(column)), lambda a, b: join(a, b)))
        width += shift
    return df.withColumn(column, F.slice(column, 1, F.greatest(F.size(column) - (size - 1), F.lit(0)))) if size > 1 else df


def with_smallest(df: DataFrame, length: int) -> DataFrame:
    """Add ``smallest``: of every ``length`` neighbours in ``hashes``, the smallest hash of a run in them."""
    run = min(length, RUN_WORDS)
    return widen(widen(df.withColumn("smallest", F.col("hashes")), "smallest", run, F.xxhash64), "smallest", length - run + 1, F.least)


def word_hashes() -> Column:
    return F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")


def passage(start: Column, length: int) -> Column:
    """``length`` of the ``words`` from ``start`` on, which counts from 0."""
    return F.concat_ws(" ", *[F.get("words", start + i) for i in range(length)])


def benchmark_passages(benchmark: DataFrame, length: int, id_col: str = "item_id", text_col: str = "text") -> tuple[DataFrame, list[int]]:
    """``item_id``, ``length``, ``passage`` and ``print`` for every passage to look for, and the lengths there are.

    These are all runs of ``length`` words of an item, or the item as a whole if it has fewer.
    """
    items = texts(benchmark, id_col, text_col).select(F.col("doc_id").alias("item_id"), words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).select("*", word_hashes(), F.least(F.size("words"), F.lit(length)).alias("length"))
    lengths = [r["length"] for r in items.select("length").distinct().orderBy("length").collect()]
    found = []
    for n in lengths or [length]:
        prints = with_smallest(items.where(F.col("length") == n), n).select("item_id", "length", "words", F.posexplode_outer("smallest").alias("start", "print"))
        found.append(prints.select("item_id", "length", passage(F.col("start"), n).alias("passage"), "print"))
    return reduce(DataFrame.unionByName, found), lengths


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Per document, the words that also stand in benchmark items, ``length`` or more in a row.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside such a passage) and ``items`` (their
    sorted ``item_id`` as strings). An item of fewer than ``length`` words counts where all of it occurs.

    One row comes back for each row of ``docs``, also for repeated ones and those without an
    id. Null and empty texts have no words and no hits. Items without an id add to ``n_hit``
    only; repeated items count once. Texts may be of any length, and other columns of either
    table are not used.
    """
    passages, lengths = benchmark_passages(benchmark, length)
    passages = write_and_read(passages, "benchmark-passages")
    # a document's id may repeat, its id together with its text may not matter if it does
    source = texts(docs).select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("row"), "text")
    in_words = source.select("row", words(F.col("text")).alias("words"))

    marked = in_words.select("row", F.size("words").cast("long").alias("n_words"), word_hashes(), F.array().cast("array<bigint>").alias("prints"))
    for n in lengths:
        marked = with_smallest(marked, n).withColumn("prints", F.array_union("prints", "smallest")).drop("smallest")
    index = write_and_read(marked.drop("hashes"), "fingerprints")

    prints = index.select("row", F.explode("prints").alias("print"))
    shared = prints.join(passages.select("print").distinct(), "print", "left_semi").groupBy("row").agg(F.collect_set("print").alias("shared"))
    again = source.join(shared, "row").select("row", "shared", words(F.col("text")).alias("words")).select("*", word_hashes())
    places = []
    for n in lengths or [length]:
        at = F.array_compact(F.transform("smallest", lambda x, i: F.when(F.array_contains("shared", x), i)))
        there = with_smallest(again, n).select("row", "words", F.explode_outer(at).alias("start"))
        places.append(there.where("start is not null").select("row", "start", F.lit(n).alias("length"), passage(F.col("start"), n).alias("passage")))
    found = reduce(DataFrame.unionByName, places)

    # passages of the same items share one list of them
    of_passage = passages.groupBy("length", "passage").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    of_passage = of_passage.select("length", "passage", "items", F.sha2(F.to_json("items"), 256).alias("group"))
    hits = write_and_read(found.join(of_passage, ["length", "passage"]).select("row", "start", "length", "group"), "passages-found")
    covered = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"))
    named = hits.select("row", "group").distinct().join(of_passage.select("group", "items").distinct(), "group")
    named = named.groupBy("row").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return (
        index.select("row", "n_words")
        .join(covered.select("row", covered_words("spans").alias("n_hit")), "row", "left")
        .join(named, "row", "left")
        .select("row.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def covered_words(spans: str) -> Column:
    """How many places the sorted spans (``start``, ``length``) cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(done: Column, span: Column) -> Column:
        end = F.greatest(done["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (done["n"] + end - F.greatest(done["end"], span["start"])).alias("n"))

    return F.aggregate(spans, start, add, lambda done: done["n"])


def contamination_report(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``find_contamination`` with the items as a count and a digest, and a flag for any hit."""
    return find_contamination(docs, benchmark, length).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
