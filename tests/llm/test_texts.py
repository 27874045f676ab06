"""Operators on texts against brute force, on small invented rows with odd ones among them."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tickwise.llm import bpe, chunks, fingerprints, language_model, ngram_join, packing, passages, personal, sharding, toxicity

# invented syllables stand in for prose
SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "vo", "ri", "pel", "dan", "ox"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    shared = prose(rng, 40)
    texts += [f"{prose(rng, 30)} {shared} {prose(rng, 20)}" for _ in range(12)]
    base = texts[0] + " " + prose(rng, 100)
    texts += [base, base, base + " end", base.replace("ka", "KA", 1)]
    odd = [None, "", "", " \n\t ", "é" * 40, "ab" * 20_000, "Σ<|endoftext|>x\x1cy\xa0z", "'s it's 12,5 ²"]
    return [*enumerate(texts + odd)]


def result(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_encoding_equals_the_library(frame, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = result(bpe.decode_documents(bpe.encode_documents(frame(rows))))
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(found[doc_id]["ids"]) == ids
        assert found[doc_id]["decoded"] == library.decode(ids, skip_special_tokens=False)


def check_passages(frame, rows):
    found = result(passages.remove_repeats(frame(rows), ["size"]))
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + 50)}
        seen.update(strings)
        r = found[doc_id]
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert (r["n_bytes"], r["n_removed"]) == (len(data), len(gone))
        assert r["n_spans"] == sum(i - 1 not in gone for i in gone)
        assert r["carried"]["size"] == 7
    assert any(r["n_removed"] for r in found.values())


def test_passages_equal_a_direct_search(frame, rows):
    check_passages(frame, rows)


def test_a_frequent_anchor_is_spread_over_buckets(frame, rows, monkeypatch):
    phrase = "oter dan mimi da"  # hashes lower than nearly all others, so it anchors what surrounds it
    rng = random.Random(7)
    many = [f"{prose(rng, 12)} {phrase} {prose(rng, 12)}" for _ in range(600)]
    many += [many[5][20:] + " ox", many[9], "ka" + many[9][:-30]]
    look_up = passages.smallest_ids

    def limited(parts, ids):
        held = sum(len(p) - 49 for p in parts if phrase.encode() in p)
        assert held < 600 * 35 / 4, f"one bucket holds {held} strings around the phrase"
        return look_up(parts, ids)

    monkeypatch.setattr(passages, "smallest_ids", limited)
    monkeypatch.setattr(passages, "MOST_SEGMENTS", 100, raising=False)
    check_passages(frame, rows + [(1000 + i, t) for i, t in enumerate(many)])


def test_ngram_links_equal_all_pairs(frame, rows):
    def grams(text):
        w = (text or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: grams(t) for i, t in rows}
    found = result(ngram_join.ngram_links(frame(rows)))
    for i, a in sets.items():
        linked = [j for j, b in sets.items() if j != i and a and b and len(a & b) / len(a | b) >= 0.8]
        assert found[i]["n_links"] == len(linked)
        assert found[i]["class_id"] == min([i, *linked])


def test_packing_is_a_round_trip(frame, rows):
    pieces = packing.pack_documents(frame(rows), length=256).collect()
    ids = {r["doc_id"]: [*r["ids"], 2] for r in bpe.encode_documents(frame(rows)).collect()}
    at = dict.fromkeys(ids, 0)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids[p["doc_id"]]
        assert p["start"] == at[p["doc_id"]] and p["doc_tokens"] == len(own)
        at[p["doc_id"]] += p["length"]
        part = b"".join(x.to_bytes(4, "little") for x in own[p["start"] : at[p["doc_id"]]])
        assert p["ids_crc32"] == zlib.crc32(part)
    assert at == {i: len(x) for i, x in ids.items()}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in ends.values())


def test_language_model_counts_and_gains(frame, rows):
    found = result(language_model.score_documents(frame(rows)))
    counts, tokens = {}, {i: [*(t or "").lower().replace("σ", "Σ").encode().split(), None] for i, t in rows}
    learned = [i for i in tokens if zlib.crc32(str(i).encode()) % 7 != 2]
    for i in learned:
        for w in tokens[i]:
            counts[w] = counts.get(w, 0) + 1
    for i, own in tokens.items():
        assert found[i]["held_out"] == (i not in learned)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(w in counts for w in own))
        total = sum(counts.values())
        assert found[i]["train_tokens"] == total
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert math.isclose(found[i]["base_score"], base, rel_tol=1e-9)
    held = [r for r in found.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_fingerprints_follow_each_other(frame, rows):
    found = result(fingerprints.fingerprint_edits(frame(rows)))
    order = sorted(rows, reverse=True)
    for (i, text), (j, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = (fingerprints.order_minhash(x or "") for x in (text, following))
        assert found[i]["near_next"] == fingerprints.likeness(a, b)
    words = prose(random.Random(4), 80).split()
    swapped = " ".join(words[40:] + words[:40])
    mark = fingerprints.order_minhash(" ".join(words))
    assert fingerprints.likeness(mark, fingerprints.order_minhash(swapped)) < 0.8
    assert fingerprints.likeness(mark, fingerprints.order_minhash(" ".join(words) + " x")) > 0.6


def test_shards_keep_equal_texts_together(frame, rows):
    many = rows + [(1000 + i, "one text many times") for i in range(400)]
    found = sharding.shard_documents(frame(many), 4).collect()
    of_text = {}
    for r in found:
        of_text.setdefault(r["digest"], set()).add(r["shard"])
    assert all(len(s) == 1 for s in of_text.values())
    for shard in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_capacity_is_the_smallest():
    import numpy as np

    rng = random.Random(2)
    for _ in range(50):
        sizes = np.array([rng.randint(1, 30) for _ in range(rng.randint(1, 40))])
        n = rng.randint(1, 6)
        best = sharding.smallest_capacity(sizes, n)
        assert sharding.greedy_cuts(np.cumsum(sizes), best, n) is not None
        assert best == sizes.max() or sharding.greedy_cuts(np.cumsum(sizes), best - 1, n) is None


def test_a_large_group_leaves_the_cut_search_small(spark, monkeypatch):
    import numpy as np

    rng = random.Random(6)
    groups = sorted((hashlib.sha256(str(i).encode()).hexdigest(), rng.randint(1, 2000)) for i in range(20_000))
    groups[7000] = groups[7000][0], 800_000  # 4% of all bytes
    table, collected = spark.createDataFrame(groups, "digest string, size long"), []
    collect = type(table).collect
    monkeypatch.setattr(type(table), "collect", lambda df: collected.append(collect(df)) or collected[-1])
    starts = sharding.find_boundaries(table, 16)
    assert collected and max(map(len, collected)) <= 16 * 256
    sizes = np.array([n for _, n in groups])
    cuts = sharding.greedy_cuts(np.cumsum(sizes), sharding.smallest_capacity(sizes, 16), 16)
    assert [sum(d < s for d, _ in groups) for s in starts] == cuts[:-1]


def test_patterns_and_masking(frame):
    # invented addresses and numbers
    text = "mail a.b@mail.example.com, 10.0.0.256 or 10.0.0.1, +1 (555) 555-0100, 4111 1111 1111 1111 end"
    spans = [(personal.KINDS[k], text[a:b]) for a, k, b in personal.pattern_spans(text)]
    assert spans == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 555-0100"), ("card", "4111 1111 1111 1111")]
    df = frame([(1, text), (2, None), (3, "")])
    masked = df.select("doc_id", personal.redact("text", personal.personal_spans("text", personal.SpanField({}))).alias("t"))
    assert result(masked)[1]["t"] == "mail <email>, 10.0.0.256 or <ip>, <phone>, <card> end"
    assert personal.pattern_spans("1" * 100_000 + "@" * 1000) == []


def test_field_learns_spans_and_leaves_prose_alone():
    # invented phone numbers
    rng = random.Random(3)
    texts = [f"{prose(rng, 6)} +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {prose(rng, 6)} {rng.randint(1, 99)}" for _ in range(200)]
    field = personal.train_field(texts)
    hits = sum(bool(field.spans(t)) for t in texts)
    assert hits > 180
    assert field.spans("ka lo 12 mi ter 7") == []


def test_a_text_full_of_numbers_leaves_the_others_their_share(frame):
    # invented phone numbers
    rng = random.Random(8)
    texts = [f"{prose(rng, 6)} +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {prose(rng, 6)}" for _ in range(100)]
    numbers = " ".join(f"{rng.randint(1, 99)} ka" for _ in range(2000))
    field = personal.fit_field(frame([*enumerate([numbers, *texts])]))
    assert sum(bool(field.spans(t)) for t in texts) > 90
    assert [len(r) for _, r in personal.choose_regions([numbers, *texts], 150)] == [50] + [1] * 100


def test_toxicity_on_held_out_texts(frame, spark):
    # invented insults among invented words
    rng = random.Random(5)
    data = [(i, prose(rng, 60), i % 5 == 0) for i in range(600)]
    data = [(i, t + " zorgelid quabnit" if bad else t, int(bad)) for i, t, bad in data]
    docs = frame([(i, t) for i, t, _ in data] + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, y) for i, _, y in data] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = result(toxicity.score_documents(docs, labels))
    assert all(found[i]["predicted"] == y for i, _, y in data if found[i]["held_out"])
    assert found[900]["predicted"] == found[901]["predicted"] == 0
    lexicon = toxicity.ToxicLexicon({"^zorgelid^": 5.0})
    assert lexicon.word_weight(toxicity.fold("Z0rgel1d!")) == 5.0


def test_empty_tables(frame, spark):
    docs, labels = frame([]), spark.createDataFrame([], "doc_id long, toxic int")
    for df in (
        bpe.token_digests(docs), passages.remove_repeats(docs), ngram_join.ngram_links(docs), packing.pack_documents(docs),
        language_model.score_documents(docs), fingerprints.fingerprint_edits(docs), sharding.shard_documents(docs),
        personal.span_report(docs), toxicity.score_documents(docs, labels),
    ):
        assert df.collect() == []


@pytest.mark.parametrize("bits", [17, 25])
def test_many_buckets_give_the_same_results(frame, rows, monkeypatch, bits):
    few = rows[::6] + rows[-12:]
    results = []
    for least in (16, 1 << bits):
        monkeypatch.setattr(chunks, "LEAST_CHUNKS", least)
        kept = passages.remove_repeats(frame(few)).select("doc_id", "n_removed", "kept").collect()
        scored = language_model.score_documents(frame(few)).collect()
        results.append((sorted(map(tuple, kept)), sorted((r["doc_id"], r["n_known"], round(r["base_score"], 6)) for r in scored)))  # the mixture depends on how texts are dealt into chunks
    assert results[0] == results[1]


def test_patterns_equal_plain_ones():
    # invented numbers and addresses, many of them broken
    rng = random.Random(11)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "300.1.2.3", "007.0.00.1", "+1 (555) 010-0199", "a.b@mail.example", "@x.y", "a@b", ".", " ", "9", "-", "ka"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(1500)] + ["0" * 5000 + ".0.0.1", ""]

    def digits(s):
        return re.sub("[^0-9]", "", s)

    def check_digit(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0

    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(len(p.lstrip("0")) < 4 and int(p[-9:]) < 256 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and check_digit(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    for text in texts:
        expected = [(m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(plain) for m in re.finditer(pattern, text) if holds(m[0])]
        assert personal.pattern_spans(text) == sorted(expected)


def test_spans_apart_from_others():
    rng = random.Random(12)
    for _ in range(300):
        base, more = (sorted((a := rng.randint(0, 60), 0, a + rng.randint(1, 9)) for _ in range(rng.randint(0, 8))) for _ in range(2))
        assert personal.apart_from(base, more) == [x for x in more if all(x[2] <= a or b <= x[0] for a, _, b in base)]


def test_a_text_scores_the_same_alone_and_beside_others():
    import pyarrow as pa

    # invented insult, harmless before one word
    lexicon = toxicity.ToxicLexicon({"^zorgelid^": 5.0}, {("^zorgelid^", "^ka^"), ("^lo^", "^zorgelid^")})
    texts = ["mi zorgelid", "ka ka", "lo", "zorgelid mi", "zorgelid ka", "", "zorgelid", "z0rgel1d"]
    together = lexicon.score(pa.array(texts)).tolist()
    assert together == [lexicon.score(pa.array([t]))[0] for t in texts]
    assert together[4] == together[5] < together[0] and together[6] == together[7]


def test_suffixes_are_sorted_within_their_groups():
    rng = np.random.default_rng(3)
    text = np.frombuffer(b"ab" * 60 + bytes(rng.integers(97, 99, 400).tolist()) + b"ab" * 60, np.uint8)
    places, groups = rng.integers(0, len(text) - 50, 500), rng.integers(0, 3, 500)
    order, new = passages.suffix_order(text, places, groups)
    found = [(int(groups[i]), text[places[i] : places[i] + 50].tobytes()) for i in order]
    assert found == sorted(found) and sorted(order.tolist()) == list(range(500))
    assert new.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(500)]


def test_words_merged_side_by_side_equal_the_library(monkeypatch):
    # invented words of mixed alphabets, some of them longer than what is merged side by side
    rng = random.Random(3)
    letters = [*"theingouraé́ßΣςжя中½²'.,!?$9 \n"] + ["the", "ing", " ", "<|endoftext|>", "<|", "İ", "q" * 40]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(800)]
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.default_vocabulary())
    expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    for most in (bpe.SIDE_BY_SIDE, 1):
        monkeypatch.setattr(bpe, "SIDE_BY_SIDE", most)
        counts, ids = bpe.WordBpe(bpe.read_vocabulary()).encode_all(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_encoder_keeps_no_words_between_batches():
    rng = random.Random(5)
    encoder = bpe.WordBpe(bpe.read_vocabulary())
    encoder.encode("some words first")
    tracemalloc.start()
    for _ in range(5):
        encoder.encode(prose(rng, 10_000))
    grown = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert grown < 200_000
