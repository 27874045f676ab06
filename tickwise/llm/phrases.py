"""Phrases whose words occur together far more often than apart.

Texts are gathered into shards, and the words of each shard into an index: its rows are all
places in the shard, sorted by the words that follow, and it holds the word before each place
(the Burrows-Wheeler transform). A phrase is a range of rows. The ranges of all phrases with
one word more follow from those of the shorter ones, a word added on the left.

Most phrases are rare, so none is sent before a bound of its count is known. Each phrase of two or
three words falls into one of many slots by a hash, and shards send only how much each of their slots
holds, which takes about a byte. A phrase can be frequent only if its slot is, and a longer one only
if this holds for all its parts. Those left are sent and counted exactly.

Words that are frequent themselves are numbered for the whole corpus, so a phrase is a short row of
numbers that is the same in every shard, and each one found frequent is put into words once, after
all is added up. Whatever passes between shards and the buckets that add up goes in packed messages.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwise.llm.chunks import pack_counts, runs_of, unpack_counts
from tickwise.llm.common import list_array, texts, write_and_read

#: Most words of a phrase.
LONGEST = 5
#: Bytes of text in a shard; a longer text makes a shard of its own.
SHARD_BYTES = 16 << 20
#: Words of the corpus for each bucket of words, slots or phrases.
WORDS_PER_BUCKET = 1 << 22
#: Most words of a phrase that has a slot.
LONGEST_IN_SLOTS = 3
#: Words of the corpus for each slot.
WORDS_PER_SLOT = 8
#: Signs that no phrase spans, and blanks between words.
BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_CLASS = bytes(2 if b in BREAKS else 1 if b in BLANKS else 0 for b in range(256))


def read_words(strings: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in a row, the text each one belongs to, and whether a break stands before it."""
    data = b"\n".join(strings).translate(_LOWER)
    kinds = np.frombuffer(data.translate(_CLASS), np.uint8)
    inside = np.concatenate([[False], kinds == 0, [False]])
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    lengths = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1 - starts
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data.translate(None, BREAKS + BLANKS)))
    text_ends = np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)) + 1)
    breaks = np.cumsum(kinds == 2, dtype=np.int32)[starts] if len(starts) else np.zeros(0, np.int32)
    owner = np.repeat(np.arange(len(strings)), np.diff(np.searchsorted(starts, text_ends), prepend=0))
    return words, owner, np.diff(breaks, prepend=-1) > 0


def number_words_of_shard(strings: list[bytes], langs: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """The places of a shard, 0 for a break, and the count, word and language of each number from 1 on."""
    words, owner, after_break = read_words(strings)
    coded = words.dictionary_encode()
    known = max(1, len(coded.dictionary))
    both = np.asarray(langs.indices, np.int64)[owner] * known + np.asarray(coded.indices, np.int64)
    order = stable_order(both)
    numbers, distinct = ranks_of(order, both), both[order][np.diff(both[order], prepend=-1) != 0]
    text = np.zeros(len(numbers) + int(after_break.sum()) + 1, np.int32)
    text[np.arange(len(numbers)) + np.cumsum(after_break)] = numbers + 1
    return text, np.bincount(numbers, minlength=len(distinct)), coded.dictionary.take(pa.array(distinct % known)), distinct // known


def stable_order(numbers: np.ndarray) -> np.ndarray:
    """Places sorted by their number, equal ones as they stand; sorts numbers and places in one."""
    bits = len(numbers).bit_length()
    order = np.sort(numbers.astype(np.int64) << bits | np.arange(len(numbers))) & ((1 << bits) - 1)
    return order.astype(np.int32)  # a shard has fewer places than that


def ranks_of(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Number each place by its keys; ``order`` has the places sorted by them."""
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(reduce(np.logical_or, [np.diff(k[order], prepend=k[order[:1]]) != 0 for k in keys]), dtype=np.int32)
    return ranks


def word_before(text: np.ndarray) -> np.ndarray:
    """The number before each place, with the places sorted by the ``LONGEST`` numbers that follow."""
    order, span = stable_order(text), 1
    ranks = ranks_of(order, text)
    while span < LONGEST:
        step = min(span, LONGEST - span)  # two known stretches may overlap
        order = (order - step) % len(text)  # sorted by what follows ``step`` places on
        order = order[stable_order(ranks[order])]
        ranks = ranks_of(order, ranks, np.roll(ranks, -step))
        span += step
    return text[order - 1]


def squeeze(data: bytes) -> bytes:
    """``data`` compressed, with its length in front."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expand(packed: bytes) -> bytes:
    """What ``squeeze`` was given."""
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones; most numbers are small, so this compresses well."""
    return squeeze(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The numbers from ``pack_numbers``."""
    lines = np.frombuffer(expand(packed), np.uint8).reshape(4, -1).T
    return np.ascontiguousarray(lines).view("<u4").ravel().astype(np.int32)


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Sorted numbers as the steps between them."""
    return pack_numbers(np.diff(numbers, prepend=0))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """The numbers from ``pack_sorted``."""
    return np.cumsum(unpack_numbers(packed), dtype=np.int64)


def unpack_words(messages: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """How many words each message has, and all of them in a row with their languages."""
    lists = pc.split_pattern(pa.array([*map(expand, messages["words"].to_pylist())], pa.binary()), "\n")
    lengths = np.diff(np.asarray(lists.offsets))
    langs = messages["lang"].combine_chunks().take(pa.array(np.repeat(np.arange(len(lengths)), lengths)))
    return lengths, pa.table({"lang": langs, "phrase": lists.flatten().view(pa.string())})


def join_names(words: pa.Table) -> pa.Array:
    """Language and word in one; words have no blanks, so no two of these are the same."""
    return pc.binary_join_element_wise(words["lang"], words["phrase"], " ").combine_chunks()


def bucket_bits(words: int) -> int:
    """Bits of a bucket's number in a corpus of so many words."""
    return max(3, (words // WORDS_PER_BUCKET).bit_length())


def slot_bits() -> int:
    """Bits of a slot's number within its bucket."""
    return max(1, WORDS_PER_BUCKET // WORDS_PER_SLOT - 1).bit_length()


class PhraseIndex:
    """Ranges of rows for all phrases of a shard; 0 stands for a break and words count from 1.

    ``before`` has the word before each place, for ``distinct`` words.
    """

    def __init__(self, before: np.ndarray, distinct: int):
        self.first = np.repeat(np.arange(distinct + 1, dtype=np.int32), np.bincount(before, minlength=distinct + 1))
        self.forward = stable_order(before)  # row of the next place

    def levels(self) -> Iterator[np.ndarray]:
        """Where the ranges of phrases of two, three and more words begin."""
        change = np.diff(self.first, prepend=-1) != 0
        number = self.first
        for _ in range(LONGEST - 1):
            # a word on the left: rows stay together if the next place lies in one range of the shorter phrase
            begins = change | (np.diff(number[self.forward], prepend=-1) != 0)
            number = np.cumsum(begins, dtype=np.int32)
            yield np.flatnonzero(begins)

    def words_of(self, rows: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
        """``values`` of the ``size`` words from each row on, a line for each row."""
        out = np.empty((len(rows), size), np.uint32)
        for place in range(size):
            out[:, place] = values[self.first[rows]]
            rows = self.forward[rows]
        return out

    def search(self, longest: int, words: np.ndarray, keep: Callable[[np.ndarray, int], np.ndarray] | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Phrases of up to ``longest`` words whose shorter parts are all kept.

        ``words`` says which words are kept, and ``keep`` which phrases, given their rows and size.
        Yields the size, and a row and the count of each phrase.
        """
        kept = words[self.first]
        for size, begins in enumerate(self.levels(), 2):
            counts = np.diff(begins, append=len(self.first))
            chosen = np.flatnonzero(kept[begins] & kept[self.forward[begins]])
            if keep:
                chosen = chosen[keep(begins[chosen], size)]
            yield size, begins[chosen], counts[chosen]
            if size == longest:
                return
            is_chosen = np.zeros(len(begins), bool)
            is_chosen[chosen] = True
            kept = np.repeat(is_chosen, counts)


def hash_phrases(words: np.ndarray, bits: int) -> np.ndarray:
    """A number of so many bits for each phrase, the same in whatever shard it is."""
    key = np.zeros(len(words), np.uint64)
    for word in words.T:
        key ^= key >> np.uint64(29)
        key ^= word
        key *= np.uint64(0x9E3779B97F4A7C15)
    key >>= np.uint64(64 - bits)
    return key.view(np.int64)


def build_shards(docs: DataFrame) -> DataFrame:
    """Shards of the corpus: the word before each place, and messages on their words and slots."""
    source = texts(docs, "doc_id", "text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")).select("text", "lang")
    bits = bucket_bits((source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6)  # a word and its blank, roughly
    in_bucket = slot_bits()

    def word_messages(words: pa.Array, langs: np.ndarray, names: list[str], buckets: np.ndarray, counts: np.ndarray) -> list[dict]:
        """One for each bucket and language; the words are sorted by language."""
        order = stable_order(buckets)
        langs, buckets, counts = langs[order], buckets[order], counts[order]
        runs = runs_of(buckets * len(names) + langs)[1]
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([*(r.start for r in runs), len(words)], pa.int32()), words.take(pa.array(order))), "\n").cast(pa.binary())
        return [
            {"bucket": int(buckets[r.start]), "at": r.start, "lang": names[langs[r.start]], "words": squeeze(w.as_py()), "counts": squeeze(pack_counts(counts[r]))}
            for r, w in zip(runs, joined)
        ]

    def slot_messages(index: PhraseIndex, hashes: np.ndarray) -> list[dict]:
        """One for each bucket and size of phrases, with the slots that the shard uses."""
        out = []
        for size, rows, counts in index.search(LONGEST_IN_SLOTS, np.arange(len(hashes)) > 0):
            slots = hash_phrases(index.words_of(rows, size, hashes), bits + in_bucket)
            order = stable_order(slots)
            slots, counts = slots[order], counts[order]
            for bucket, p in zip(*runs_of(slots >> in_bucket)):
                out.append({"bucket": int(bucket), "slots": pack_sorted(slots[p] & (1 << in_bucket) - 1), "counts": squeeze(pack_counts(counts[p]))})
        return out

    def shard(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        langs = table["lang"].combine_chunks().dictionary_encode()
        text, counts, words, lang = number_words_of_shard(table["text"].cast(pa.large_binary()).to_pylist(), langs)
        names = langs.dictionary.to_pylist()
        starts = [zlib.crc32(name.encode() + b" ") for name in names]
        hashes = np.zeros(len(words) + 1, np.uint32)
        hashes[1:] = np.fromiter((zlib.crc32(w.as_buffer(), starts[g]) for w, g in zip(words.cast(pa.binary()), lang)), np.uint32, len(words))
        buckets = (hashes[1:] >> 32 - bits).astype(np.int64)
        before = word_before(text)
        row = {
            "shard": uuid.uuid4().hex,
            "bits": bits,
            "buckets": pack_numbers(buckets),
            "before": pack_numbers(before),
            "words": word_messages(words, lang, names, buckets, counts),
            "slots": slot_messages(PhraseIndex(before, len(words)), hashes),
        }
        return pa.RecordBatch.from_pylist([row], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += pc.sum(pc.binary_length(batch.column(0))).as_py() or 0
            if size >= SHARD_BYTES:
                yield shard(held)
                held, size = [], 0
        if size:
            yield shard(held)

    of_words = {"bucket": pa.int64(), "at": pa.int64(), "lang": pa.string(), "words": pa.binary(), "counts": pa.binary()}
    of_slots = {"bucket": pa.int64(), "slots": pa.binary(), "counts": pa.binary()}
    lists = {k: pa.list_(pa.struct([*v.items()])) for k, v in (("words", of_words), ("slots", of_slots))}
    schema = pa.schema({"shard": pa.string(), "bits": pa.int64(), "buckets": pa.binary(), "before": pa.binary(), **lists})
    fields = """shard string, bits long, buckets binary, before binary,
        words array<struct<bucket: long, at: long, lang: string, words: binary, counts: binary>>,
        slots array<struct<bucket: long, slots: binary, counts: binary>>"""
    return write_and_read(source.mapInArrow(run, fields), "phrase-shards")


def count_words(shards: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and count ``a`` of all words."""

    def add_up(bucket: pa.Table) -> pa.Table:
        lengths, words = unpack_words(bucket)
        counts = [unpack_counts(expand(c), n) for c, n in zip(bucket["counts"].to_pylist(), lengths.tolist())]
        totals = words.append_column("a", pa.array(np.concatenate(counts))).group_by(["lang", "phrase"], use_threads=False).aggregate([("a", "sum")])
        return totals.select(["lang", "phrase", "a_sum"]).rename_columns(["lang", "phrase", "a"])

    return shards.select(F.explode("words").alias("w")).select("w.*").groupBy("bucket").applyInArrow(add_up, "lang string, phrase string, a long")


def number_words(words: DataFrame) -> DataFrame:
    """``words`` with a ``number`` from 1 on for each row, about as large as their count at most."""
    parts = words.withColumn("part", F.pmod(F.xxhash64("lang", "phrase"), F.lit(256)).cast("int"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("lang", "phrase"))
    return write_and_read(parts.select("lang", "phrase", ((place - 1) * 256 + F.col("part") + 1).alias("number")), "word-numbers")


def count_phrases(shards: DataFrame, numbered: DataFrame, least: int, words: int) -> DataFrame:
    """``numbers`` of the words and count ``a`` of each phrase that occurs ``least`` times or more, once."""
    bits, in_bucket = bucket_bits(words), slot_bits()
    first = shards.select("bits").first()
    shard_bits = first.bits if first else bits

    def number(sent: pa.Table, known: pa.Table) -> pa.Table:
        """Number and hash of each word that a shard sent, 0 for rare ones."""
        lengths, names = unpack_words(sent)
        at = np.asarray(pc.index_in(join_names(names), join_names(known)).fill_null(len(known)))
        columns = []
        for name in ("number", "hash"):
            values = np.append(np.asarray(known[name]), 0).astype(np.uint32)[at]
            columns.append(pa.array([squeeze(v.tobytes()) for v in np.split(values, np.cumsum(lengths)[:-1])][: len(sent)], pa.binary()))
        return pa.table([sent["shard"], sent["at"], *columns], ["shard", "at", "numbers", "hashes"])

    def find_full(bucket: pa.Table) -> pa.Table:
        """Slots of each shard that hold ``least`` phrases or more in all shards together."""
        totals = np.zeros(1 << in_bucket, np.int64)
        sent = [unpack_sorted(s) for s in bucket["slots"].to_pylist()]
        for slots, counts in zip(sent, bucket["counts"].to_pylist()):
            np.add.at(totals, slots, unpack_counts(expand(counts), len(slots)))
        full = [pack_sorted(np.unique(s[totals[s] >= least])) for s in sent]
        return pa.table([bucket["shard"], bucket["bucket"], pa.array(full, pa.binary())], ["shard", "at", "slots"])

    def send(shard: pa.Table, answers: pa.Table) -> pa.Table:
        """Phrases of a shard that may be frequent, with their counts, for the buckets that add them up."""
        out = []
        if len(shard) and len(answers):
            answers = answers.sort_by("at")
            of_words, of_slots = answers.filter(pc.field("slots").is_null()), answers.filter(pc.field("slots").is_valid())
            buckets = unpack_numbers(shard["buckets"][0].as_py())
            numbers, hashes = np.zeros((2, len(buckets) + 1), np.uint32)
            for values, column in ((numbers, "numbers"), (hashes, "hashes")):
                values[stable_order(buckets) + 1] = np.frombuffer(b"".join(map(expand, of_words[column].to_pylist())), np.uint32)
            full = [unpack_sorted(s) + (b << in_bucket) for b, s in zip(of_slots["at"].to_pylist(), of_slots["slots"].to_pylist())]
            full = np.sort(np.concatenate([*full, [1 << 62]]))
            index = PhraseIndex(unpack_numbers(shard["before"][0].as_py()), len(buckets))

            def keep(rows: np.ndarray, size: int) -> np.ndarray:
                if size > LONGEST_IN_SLOTS:
                    return np.ones(len(rows), bool)
                slots = hash_phrases(index.words_of(rows, size, hashes), shard_bits + in_bucket)
                return full[np.searchsorted(full, slots)] == slots

            for size, rows, counts in index.search(LONGEST, numbers > 0, keep):
                phrases = index.words_of(rows, size, numbers)
                buckets = hash_phrases(phrases, bits)
                order = np.lexsort((*phrases.T[::-1], buckets))
                for bucket, p in zip(*runs_of(buckets[order])):
                    out.append((int(bucket), size, squeeze(phrases[order[p]].T.tobytes()), squeeze(pack_counts(counts[order[p]]))))
        kinds = {"bucket": pa.int64(), "size": pa.int64(), "words": pa.binary(), "counts": pa.binary()}
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds.values())], [*kinds])

    def add_up(bucket: pa.Table) -> pa.Table:
        out = []
        for size in sorted(set(bucket["size"].to_pylist())):
            sent = bucket.filter(pc.field("size") == size)
            words = [np.frombuffer(expand(w), np.uint32).reshape(size, -1) for w in sent["words"].to_pylist()]
            counts = [unpack_counts(expand(c), w.shape[1]) for c, w in zip(sent["counts"].to_pylist(), words)]
            names = [f"w{i}" for i in range(size)]
            totals = pa.table([*map(pa.array, np.concatenate(words, 1)), pa.array(np.concatenate(counts))], [*names, "a"])
            totals = totals.group_by(names, use_threads=False).aggregate([("a", "sum")]).filter(pc.field("a_sum") >= least)
            found = np.stack([totals[n].to_numpy() for n in names], 1).astype(np.int32)
            out.append(pa.table({"numbers": list_array(np.full(len(found), size), found.ravel()), "a": totals["a_sum"]}))
        return pa.concat_tables(out)

    hashed = numbered.withColumn("hash", F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")))
    hashed = hashed.withColumn("bucket", F.shiftright("hash", 32 - shard_bits))
    sent = shards.select("shard", F.explode("words").alias("w")).select("shard", "w.bucket", "w.at", "w.lang", "w.words")
    known = sent.groupBy("bucket").cogroup(hashed.groupBy("bucket")).applyInArrow(number, "shard string, at long, numbers binary, hashes binary")
    full = shards.select("shard", F.explode("slots").alias("s")).select("shard", "s.*").groupBy("bucket").applyInArrow(find_full, "shard string, at long, slots binary")
    answers = known.unionByName(full, allowMissingColumns=True)
    found = shards.select("shard", "buckets", "before").groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(send, "bucket long, size long, words binary, counts binary")
    return write_and_read(found.groupBy("bucket").applyInArrow(add_up, "numbers array<int>, a long"), "phrase-counts")


def frequent_phrases(shards: DataFrame, words: DataFrame, least: int, total: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``a`` of all phrases that occur ``least`` times or more.

    ``words`` are those that do so themselves, and ``total`` is the count of all words.
    """
    numbered = number_words(words)
    found = count_phrases(shards, numbered, least, total)
    spelled = found.select("numbers", "a", F.posexplode("numbers").alias("at", "number")).join(numbered, "number")
    spelled = spelled.groupBy("numbers", "a").agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "phrase"))).alias("words"))
    return spelled.select("lang", F.array_join("words.phrase", " ").alias("phrase"), F.size("numbers").cast("long").alias("size"), "a")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language whose parts attract each other most.

    Takes ``text`` and ``lang``; words are counted for each language apart, with A-Z in lower
    case, and null languages count as ``und``. A phrase has two to five words without a break
    between them and occurs ``least`` times or more. It can be cut in two parts that occur l
    and r times; its score is 1000 * a * n / (l * r), rounded down, at the cut where this is
    lowest (the first of equal ones), with a its own count and n that of all words. A phrase
    that only occurs inside a longer frequent one is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Null and empty
    texts have no words, repeated rows count each, texts may be of any length, and other
    columns are not used.
    """
    shards = build_shards(docs)
    words = write_and_read(count_words(shards), "words")
    all_words = words.groupBy("lang").agg(F.sum("a").alias("n"))
    often = words.where(F.col("a") >= least)
    found = write_and_read(frequent_phrases(shards, often.drop("a"), least, words.agg(F.sum("a")).first()[0] or 0), "phrases")

    parts = F.split("phrase", " ")
    cuts = found.select("lang", "phrase", "size", "a", parts.alias("parts"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - 1)).alias("k"))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("parts", start.cast("int"), length.cast("int")), " ")

    cuts = cuts.select("lang", "phrase", "size", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size")).alias("right"))
    counts = often.unionByName(found.drop("size"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    cuts = write_and_read(cuts, "phrase-cuts")

    # all that a longer phrase covers is covered by one that has a single word more
    inner = cuts.where("k = size - 1 and l = a").select("lang", F.col("left").alias("phrase"))
    inner = inner.unionByName(cuts.where("k = 1 and r = a").select("lang", F.col("right").alias("phrase")))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "n")}
    scored = cuts.join(all_words, "lang").withColumn("top", exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)")).withColumn("bottom", exact["l"] * exact["r"])
    scored = scored.withColumn("score", F.expr("top div bottom"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")).join(inner, ["lang", "phrase"], "left_anti")
    best = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the first of each part of a language, then the first of these
    first = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return first.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
