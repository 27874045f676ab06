"""Rearranged documents against a direct cut, on invented texts."""

import hashlib
import random
import re

from tickwise.llm import infilling


def cut(doc_id, text):
    """Form, output and lengths by the plainest way."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_output_equals_a_direct_cut(frame):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcXYZ  .\n1é語😀<SPM>", k=rng.randint(0, 3000))) for _ in range(150)]
    passage = "".join(rng.choices("kalomiter vosun.", k=5000))
    texts += [t[:50] + passage + t[:9] for t in texts[:20]]
    texts += [None, "", "a", "é", "<P>", "a<", "<<S", "ab" * 100_000, "語" * 50_000, "." * 30_000, texts[3], texts[3]]
    rows = [*enumerate(texts), (None, texts[3]), (5, texts[5])]
    found = infilling.fill_in_middle(frame(rows)).withColumn("restored", infilling.restored()).collect()
    assert len(found) == len(rows)
    expected = sorted([(i, *cut(i, t or ""), t or "") for i, t in rows], key=str)
    assert sorted([tuple(r) for r in found], key=str) == expected
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_equal_passages_fall_into_equal_chunks():
    rng = random.Random(2)
    passage, others = rng.randbytes(40_000), [rng.randbytes(n) for n in (0, 77, 5001)]
    sets = [set(infilling.chunks(other + passage)) for other in others]
    assert len(sets[0] & sets[1] & sets[2]) > 0.9 * len(sets[0])
    memo = infilling.ChunkMemo()
    data = b"one word, " * 100
    assert infilling.UnitCounts(data, memo).total() == 500 and memo.known
    assert all(infilling.summary(k) == v for k, v in memo.known.items())


def test_no_documents(frame):
    assert infilling.infilling_digests(frame([])).collect() == []
