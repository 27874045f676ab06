"""Collocations against plain counts of all phrases, on invented texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickwise.llm import phrases


def direct(rows, least, most):
    found = {}
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        n = sum(a for p, a in counts.items() if len(p) == 1)
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and counts[p[i:j]] == a}
        best = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:most], 1)]
    return sorted(out)


def direct_counts(strings, least):
    counts = Counter()
    for piece in (p.split() for text in strings for p in text.split(".")):
        counts.update(" ".join(piece[i : i + size]) for size in range(2, 6) for i in range(len(piece) - size + 1))
    return [(p, a) for p, a in counts.items() if a >= least]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["ka", "Lo", "mi", "é", "Ö1", "pel", "dan'", "ox", "(vo", "ri\x00"]
    text = lambda n: "".join(rng.choices(words, range(10, 0, -1))[0] + rng.choices([" ", "\t ", ". ", "\n"], [20, 2, 1, 1])[0] for _ in range(n))
    out = [(text(rng.randint(0, 150)), rng.choice(["en", "de", None])) for _ in range(150)]
    out += [(f"{text(4)} sun ter pel dan vo ri {text(3)}", "en") for _ in range(30)]
    return out + [(None, "en"), ("", None), (". . ,", "fr"), (text(9000), "de"), ("ka " * 500, "es"), ("x" * 50_000, "en"), out[0], out[0]]


@pytest.mark.parametrize("shard_bytes, bucket_words", [(1 << 24, 1 << 20), (1500, 20)])
def test_scores_equal_plain_counts(spark, rows, monkeypatch, shard_bytes, bucket_words):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "WORDS_PER_BUCKET", bucket_words)
    df = spark.createDataFrame([(None, t, g, "x", 7) for t, g in rows], "doc_id long, text string, lang string, phrase string, a int")
    found = sorted(map(tuple, phrases.collocations(df.repartition(3), 12, 40).collect()))
    assert found == direct(rows, 12, 40)
    assert {r[0] for r in found} == {"en", "de", "es", "und"}


def test_a_phrase_is_passed_on_once_however_many_shards_hold_it(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 100)
    df = spark.createDataFrame([("ka lo mi. ka lo " * 10, "en")] * 20, "text string, lang string").withColumn("doc_id", F.lit(1))
    shards = phrases.build_shards(df.repartition(4))
    assert shards.count() > 1
    numbered = phrases.number_words(spark.createDataFrame([("en", w) for w in ("ka", "lo", "mi")], "lang string, phrase string"))
    numbers = {r.number: r.phrase for r in numbered.collect()}
    found = [(" ".join(numbers[i] for i in r.numbers), r.a) for r in phrases.count_phrases(shards, numbered, 100, 1000).collect()]
    assert sorted(found) == sorted(direct_counts(["ka lo mi. ka lo " * 10] * 20, 100))


def test_shards_send_packed_words_and_bounds_of_rare_phrases(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([(1, " ".join(f"w{rng.randrange(3000)}" for _ in range(1000)), "en") for _ in range(40)], "doc_id long, text string, lang string")
    shards = phrases.build_shards(df.coalesce(1))
    row = shards.select(F.size("words").alias("words"), F.size("slots").alias("slots"), F.expr("aggregate(slots, 0, (n, s) -> n + length(s.slots) + length(s.counts))").alias("bytes")).first()
    assert row.words <= 8 and row.slots <= 16, "one message for each bucket and size, however many words there are"
    assert row.bytes < 3 * 2 * 40_000, "each phrase of two or three words takes less than three bytes"


def test_phrases_count_exactly_whatever_shares_their_slots(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_PER_SLOT", phrases.WORDS_PER_BUCKET)  # nearly all phrases share a slot
    rng = random.Random(6)
    rows = [(1, " ".join(rng.choices("abcdefgh", k=200)), "en") for _ in range(20)]
    found = phrases.collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3), 9, 500).collect()
    assert sorted(map(tuple, found)) == direct([(t, g) for _, t, g in rows], 9, 500)


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.collocations(df).collect() == []
