"""Personal data in texts: strict patterns, widened by a semi-Markov conditional random field.

The patterns find well-formed addresses and numbers. Around every digit and ``@`` the field
then looks at whole candidate spans, up to a bounded number of tokens, scores their features
for each kind, and a dynamic program chooses boundaries and kinds together. It is trained on
a bounded sample of texts in which the patterns mark the spans, and adds spans that look
alike but miss the letter of a pattern.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tickwise.llm.common import bounded_sample, texts

KINDS = ("email", "ip", "card", "phone")
#: Longest candidate span, in tokens.
LONGEST = 16
Span = tuple[int, int, int]  # start, kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_HINT = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed spans, ordered by start and kind; each kind leftmost and without overlaps."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            found.append((start, 0, end := m.end()))
        at = text.find("@", max(end, at + 1))
    if not _HINT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def regions(text: str) -> list[list[tuple[int, int]]]:
    """Token boundaries of the stretches of words with a digit or ``@``, with joining signs."""
    stretches, end = [], 0
    for m in _HINT.finditer(text):
        if m.start() < end:
            continue
        start = max(end, m.start() - 64)
        start += max(text.rfind(" ", start, m.start()), text.rfind("\n", start, m.start()), start - 1) + 1 - start
        end = m.end()
        while end < len(text) and end - start < 200 and not text[end].isspace():
            end += 1
        if stretches and start - stretches[-1][1] <= 1 and end - stretches[-1][0] < 200:
            stretches[-1][1] = end
        else:
            stretches.append([start, end])
    return [[(t.start(), t.end()) for t in _TOKEN.finditer(text, a, b)] for a, b in stretches]


def candidates(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, tuple[str, ...]]]:
    """First token, token after the last, and features of every span that could be an entity."""
    out = []
    for i, (start, _) in enumerate(tokens):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1):
            end = tokens[j - 1][1]
            if not text[end - 1].isalnum():
                continue
            s = text[start:end]
            digits = _NOT_DIGIT.sub("", s)
            if not digits and "@" not in s:
                continue
            parts = s.split(".")
            before, after = text[start - 1 : start], text[end : end + 1]
            out.append((i, j, (
                "bias",
                f"digits {min(len(digits), 20)}",
                f"@ {min(s.count('@'), 2)}",
                f"dots {min(s.count('.'), 4)}",
                f"letters {any(map(str.isalpha, s))}",
                f"starts {'d' if s[0].isdigit() else 'a' if s[0].isalpha() else s[0]}",
                f"groups {min(len(_NOT_DIGIT.split(s)), 6)} {min(len(digits), 20)}",
                f"bytes {len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)}",
                f"check digit {12 <= len(digits) <= 19 and luhn(digits)}",
                f"blank {' ' in s} {'@' in s}",
                f"cut {before.isalnum() or before in '.@+-_' and before != ''} {after.isalnum() or after in ('@', '-', '_')}",
            )))
    return out


@dataclass
class SpanField:
    """Weights of the span features for each kind; without any, no span is added."""

    weights: dict[str, tuple[float, ...]]

    def spans(self, text: str, margin: float = 2.0) -> list[Span]:
        """The best joint choice of spans in every region; a span has to gain ``margin``."""
        found = []
        for tokens in regions(text) if self.weights else []:
            best, back = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
            by_end: dict[int, list] = {}
            for i, j, names in candidates(text, tokens):
                known = [w for n in names if (w := self.weights.get(n))]
                if len(known) == len(names):  # features never seen say nothing about a span
                    by_end.setdefault(j, []).append((i, [sum(k) for k in zip(*known)]))
            for j in range(1, len(tokens) + 1):
                best[j] = best[j - 1]
                for i, scores in by_end.get(j, ()):
                    kind = max(range(len(KINDS)), key=scores.__getitem__)
                    if scores[kind] > margin and best[i] + scores[kind] > best[j]:
                        best[j], back[j] = best[i] + scores[kind], (i, kind)
            j = len(tokens)
            while j:
                if back[j]:
                    i, kind = back[j]
                    found.append((tokens[i][0], kind, tokens[j - 1][1]))
                    j = i
                else:
                    j -= 1
        return found


def choose_regions(strings: list[str], most: int) -> Iterator[tuple[str, list[list[tuple[int, int]]]]]:
    """Texts with those of their regions to train on, ``most`` in all.

    Every text gives one region in each turn while it has any, in the order of a hash, so a
    text full of numbers takes only what the others leave.
    """

    def mixed(*place: int) -> bytes:
        return hashlib.blake2b(repr(place).encode(), digest_size=8).digest()

    def turns() -> Iterator[tuple[int, bytes, int, int]]:
        for d, text in enumerate(strings):
            # a number is always a candidate, an @ only in some places
            own = [r for r, t in enumerate(regions(text)) if any(text[a].isdecimal() for a, _ in t) or candidates(text, t)]
            for turn, r in enumerate(sorted(own, key=lambda r: mixed(d, r))[:most]):
                yield turn, mixed(turn, d), d, r

    chosen: dict[int, list[int]] = {}
    for *_, d, r in heapq.nsmallest(most, turns()):
        chosen.setdefault(d, []).append(r)
    for d in sorted(chosen):
        found = regions(strings[d])
        yield strings[d], [found[r] for r in sorted(chosen[d])]


def train_field(strings: list[str], max_regions: int = 1500, epochs: int = 12, rate: float = 0.3) -> SpanField:
    """Fit the weights by stochastic gradient ascent on the likelihood of the patterns' spans."""
    cases, index = [], {}
    for text, chosen in choose_regions(strings, max_regions):
        gold = {(a, b): k for a, k, b in pattern_spans(text)}
        for tokens in chosen:
            found = candidates(text, tokens)
            if not found:
                continue
            rows = np.array([[index.setdefault(n, len(index)) for n in names] for *_, names in found])
            kinds = [gold.get((tokens[i][0], tokens[j - 1][1]), -1) for i, j, _ in found]
            cases.append((len(tokens), [(i, j) for i, j, _ in found], rows, np.array(kinds)))
    if not any((kinds >= 0).any() for *_, kinds in cases):
        return SpanField({})
    weights, squares = np.zeros((len(index), len(KINDS))), np.full((len(index), len(KINDS)), 1e-6)
    for _ in range(epochs):
        for n, ends, rows, kinds in cases:
            scores = weights[rows].sum(1)
            either = np.logaddexp.reduce(scores, axis=1)
            ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
            starts: list[list] = [[] for _ in range(n + 1)]
            stops: list[list] = [[] for _ in range(n + 1)]
            for s, (i, j) in enumerate(ends):
                starts[i].append((j, either[s]))
                stops[j].append((i, either[s]))
            for j in range(1, n + 1):
                ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + e for i, e in stops[j])])
            for i in range(n - 1, -1, -1):
                behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[j] + e for j, e in starts[i])])
            i, j = np.array(ends).T
            slope = -np.exp(ahead[i][:, None] + scores + behind[j][:, None] - ahead[n])
            slope[np.flatnonzero(kinds >= 0), kinds[kinds >= 0]] += 1
            total = np.zeros_like(weights)
            np.add.at(total, rows, slope[:, None, :])
            used = np.unique(rows)
            step = total[used] - 1e-3 * weights[used]
            squares[used] += step**2
            weights[used] += rate * step / np.sqrt(squares[used])
    return SpanField({n: tuple(map(float, weights[i])) for n, i in index.items()})


def fit_field(docs: DataFrame, max_rows: int = 3000, max_regions: int = 1500) -> SpanField:
    """Train on at most ``max_rows`` documents, chosen by a hash of their id.

    Of all stretches with a digit or ``@`` in them, at most ``max_regions`` are used, with an
    equal share for each document as far as it has that many. If the patterns find nothing in
    these, the field is empty and adds no spans.
    """
    source = texts(docs)
    rows = bounded_sample(source, source.select("doc_id").where("doc_id is not null"), max_rows)
    return train_field(rows.orderBy("doc_id", "text").toArrow()["text"].to_pylist(), max_regions)


def apart_from(base: list[Span], more: list[Span]) -> list[Span]:
    """Those of ``more`` that overlap no span of ``base``, which is sorted."""
    starts, ends = [a for a, *_ in base], [0, *accumulate((b for *_, b in base), max)]
    # of the spans that begin before the end of x, none may reach into it
    return [x for x in more if ends[bisect_left(starts, x[2])] <= x[0]]


_SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def personal_spans(text: Column | str, field: SpanField) -> Column:
    """All spans of a text column in order; offsets count code points, ``base`` marks the patterns' own.

    The patterns read texts of any length whole. The field looks at stretches of 200 characters
    at most around each digit and ``@``, so no span that it adds is longer. Null and empty texts
    have no spans.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    @F.arrow_udf(_SPANS)
    def find(strings: pa.Array) -> pa.Array:
        rows = []
        for s in strings.to_pylist():
            base = pattern_spans(s or "")
            more = apart_from(base, field.spans(s or ""))
            both = sorted([*((*x, True) for x in base), *((*x, False) for x in more)])
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "base": own} for a, k, b, own in both])
        return pa.array(rows, kind)

    return find(text)


def redact(text: Column | str, spans: Column | str) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""

    @F.arrow_udf("string")
    def replace(strings: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for s, own in zip(strings.to_pylist(), found.to_pylist()):
            parts, at = [], 0
            for x in own or ():
                if x["start"] >= at:
                    parts += [s[at : x["start"]], f"<{x['kind']}>"]
                at = max(at, x["end"])
            out.append("".join([*parts, s[at:]]) if parts else s)
        return pa.array(out, pa.string())

    return replace(text, spans)


def span_report(docs: DataFrame) -> DataFrame:
    """Spans of every document: counts per kind and a digest of the patterns' spans, then all spans as text.

    Null and empty texts have no spans, and texts may be of any length. Repeated rows are
    reported each on their own, also those without an id. Other columns are not used.
    """
    found = texts(docs).select("doc_id", personal_spans("text", fit_field(docs)).alias("s"))
    base = F.filter("s", lambda x: x["base"])

    def of_kind(kind: str) -> Column:
        return F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def line(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [of_kind(k) for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(line(base), 256).alias("base_sha256"), line(F.col("s")).alias("spans"))
