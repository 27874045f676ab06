"""Benchmark passages in documents against a comparison of all windows, on invented texts."""

import random
import re

import pytest

from tickwise.llm import contamination

SYLLABLES = ["ka", "Lo", "mi", "é", "Ö1", "pel"]


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def prose(rng, n):
    return "".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))


def check(frame, rows, items, length):
    windows = {}
    for item_id, text in items:
        w = words(text)
        n = min(length, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(item_id)
    expected = []
    for doc_id, text in rows:
        w, hit, names = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if (k := tuple(w[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    names |= windows[k]
        expected.append((doc_id, len(w), len(hit), sorted(str(i) for i in names if i is not None)))
    found = contamination.find_contamination(frame(rows), frame(items, "item_id long, text string"), length)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    return expected


@pytest.mark.parametrize("length", [10, 6])
def test_hits_equal_those_of_all_windows(frame, length):
    rng = random.Random(3)
    items = [(i, prose(rng, n)) for i, n in enumerate([40, 25, 10, 9, 7, 5, 3, 1, 0, 30])]
    items += [(20, None), (21, "ka " * 15), (1, items[1][1]), (None, items[0][1][:80]), (22, items[0][1])]
    rows = [(i, prose(rng, rng.randint(0, 60))) for i in range(60)]
    for i, (_, text) in enumerate(items * 3):
        part = (text or "").split(" ")[rng.randint(0, 3) :]
        rows.append((100 + i, prose(rng, 9) + " " + " ".join(part).replace("ka", "KA") + " " + prose(rng, 8)))
    rows += [(300, None), (301, ""), (302, "...  "), (303, "ka " * 3000), (None, items[0][1]), (100, rows[60][1]), (100, "ka"), (304, "x" * 50_000)]
    expected = check(frame, rows, items, length)
    assert sum(n > 0 for _, _, n, _ in expected) > 20


def test_without_items_or_documents(frame):
    rows = [(1, "ka lo"), (2, None)]
    check(frame, rows, [], 10)
    check(frame, rows, [(1, None), (2, "!")], 10)
    check(frame, [], [(1, "ka lo")], 10)


def test_no_python_runs_on_documents(frame):
    rows = frame([(1, "ka lo")])
    plan = contamination.contamination_report(rows, rows.withColumnRenamed("doc_id", "item_id"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
