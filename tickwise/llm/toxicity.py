"""Toxicity from a weighted lexicon, learned from labelled documents.

Words are folded first: lower case, look-alike letters of other alphabets and digits that
stand for letters. An Aho-Corasick automaton then finds the lexicon's words and word stems,
phrases in which such a word is harmless are taken out again, and the weights found are
normalised by the length of the text.
"""

from __future__ import annotations

import pickle
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tickwise.llm.common import bounded_sample, crc_mod, group_sums, split_words, texts

#: Letters of other alphabets that look like Latin ones, and digits or signs used in their place.
LOOK_ALIKES = str.maketrans(
    "авгезиікмнопрстухусјѕԁɡαβεικνορτυχ0134578@$",
    "abre3uikmhonpctyxycjsdgabeiknoptuxoieastbas",
)
#: Lengths of the word stems that can enter the lexicon beside whole words.
STEMS = range(4, 9)
#: Texts that are taken apart at once while learning.
SLICE_ROWS = 2000


@lru_cache(maxsize=1 << 15)
def fold(word: str) -> str:
    """Word in plain letters, with ``^`` at each end and in place of other signs."""
    word = unicodedata.normalize("NFKC", word).lower().strip("!?.,;:\"'()[]")
    if not word.isdigit():
        word = word.translate(LOOK_ALIKES)
    return "^" + re.sub(r"\W+", "^", word) + "^"


@dataclass
class ToxicLexicon:
    """Weights of words (``^word^``) and stems (``^stem``), harmless phrases, and the final curve."""

    weights: dict[str, float]
    harmless: set[tuple[str, str]] = field(default_factory=set)
    curve: tuple[float, float, float] = (-6.0, 2.0, 0.0)

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for pattern, weight in self.weights.items():
            self.automaton.add_word(pattern, weight)
        if self.weights:
            self.automaton.make_automaton()

    def __reduce__(self):
        return ToxicLexicon, (self.weights, self.harmless, self.curve)

    def word_weight(self, folded: str) -> float:
        return max((w for _, w in self.automaton.iter(folded)), default=0.0) if self.weights else 0.0

    def features(self, strings: pa.Array) -> np.ndarray:
        """Per text: log of the weight found, and log of that weight per thousand words."""
        counts, codes, words = split_words(strings)
        folded = [fold(w) for w in words.to_pylist()]
        weights = np.array([self.word_weight(w) for w in folded])
        found = weights[codes] if len(codes) else np.zeros(0)
        if self.harmless:
            owner = np.repeat(np.arange(len(counts)), counts)
            for i in np.flatnonzero(found):
                after = folded[codes[i + 1]] if i + 1 < len(codes) and owner[i + 1] == owner[i] else ""
                before = folded[codes[i - 1]] if i and owner[i - 1] == owner[i] else ""
                if (folded[codes[i]], after) in self.harmless or (before, folded[codes[i]]) in self.harmless:
                    found[i] = 0
        total = group_sums(found, counts)
        return np.column_stack([np.log1p(total), np.log1p(1000 * total / (counts + 50))])

    def score(self, strings: pa.Array) -> np.ndarray:
        """Score of each text from 0 to 1; texts without a lexicon word get the lowest."""
        a, b, c = self.curve
        return 1 / (1 + np.exp(-np.clip(a + self.features(strings) @ [b, c], -30, 30)))


def slices(strings: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Parts of the texts with the number of the first one in each."""
    for start in range(0, len(strings), SLICE_ROWS):
        yield start, strings.slice(start, SLICE_ROWS)


def words_by_text(strings: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All folded words, then the number of a word and of a text for each word that a text holds."""
    number: dict[str, int] = {}
    codes_of, owners = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for start, part in slices(strings):
        counts, codes, words = split_words(part)
        named = np.array([number.setdefault(fold(w), len(number)) for w in words.to_pylist()], np.int64)
        pairs = np.unique(named[codes] * len(part) + np.repeat(np.arange(len(part)), counts)) if len(codes) else np.zeros(0, np.int64)
        codes_of.append((pairs // len(part)).astype(np.int32))
        owners.append((pairs % len(part) + start).astype(np.int32))
    return [*number], np.concatenate(codes_of), np.concatenate(owners)


def learn_lexicon(strings: pa.Array, toxic: list[bool], least_docs: int = 5, least_weight: float = 3.5) -> ToxicLexicon:
    """Choose words and stems by their log odds in toxic against other texts, then fit the curve.

    Frequent entries come first, and a stem stands for all longer ones. A pair of neighbouring words is harmless if it holds
    a lexicon word and occurs in at least ``least_docs`` texts, hardly ever in toxic ones.
    Without toxic or without other texts the lexicon stays empty. Texts are taken apart in slices,
    of which only the distinct words of each text are kept.
    """
    y = np.array(toxic, bool)
    if not len(y) or y.all() or not y.any():
        return ToxicLexicon({})
    folded, codes, owner = words_by_text(strings)
    bad_codes, bad_owner = codes[y[owner]], owner[y[owner]]
    bad_words, choices = np.unique(bad_codes), []
    for size in [*STEMS, None]:
        # only names that enough toxic texts hold are counted at all
        number: dict[str, int] = {}
        of_bad = [number.setdefault(folded[w][: size and size + 1], len(number)) for w in bad_words]
        known = np.full(len(folded), -1)
        known[bad_words] = of_bad
        seen = np.unique(known[bad_codes] * len(y) + bad_owner) // len(y)
        common = np.bincount(seen, minlength=len(number)) >= least_docs
        number = {n: k for k, n in enumerate(n for n, i in number.items() if common[i])}
        narrow = np.int32 if len(number) * len(y) < 1 << 31 else np.int64
        of_word = np.fromiter((number.get(w[: size and size + 1], -1) for w in folded), narrow, len(folded))
        at = of_word[codes]
        pairs = at[at >= 0] * narrow(len(y)) + owner[at >= 0]  # by name, then text
        pairs.sort()
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        is_toxic = y[pairs % len(y)]
        seen = np.bincount(pairs // len(y), minlength=len(number))
        bad = np.bincount(pairs[is_toxic] // len(y), minlength=len(number))
        weight = np.log((bad + 0.5) / (y.sum() + 1)) - np.log((seen - bad + 0.5) / ((~y).sum() + 1))
        ends, members = np.cumsum(bad), pairs[is_toxic] % len(y)
        for name, i in number.items():
            if bad[i] >= least_docs and weight[i] >= least_weight and len(name.strip("^")) >= min(STEMS):
                choices.append((-bad[i], -len(name), name, float(weight[i]), members[ends[i] - bad[i] : ends[i]]))
    # a toxic text is explained by two entries; its other words, and those of its copies, prove nothing
    odds: dict[str, float] = {}
    explained = np.zeros(len(y), np.int64)
    for *_, name, weight, members in sorted(choices, key=lambda c: c[:3]):
        if (explained[members] < 2).sum() >= least_docs and not any(name[:n] in odds for n in range(2, len(name))):
            odds[name] = weight
            explained[members] += 1
    lexicon = ToxicLexicon(odds)
    around: dict[tuple[str, str], set[int]] = {}
    for start, part in slices(strings):
        counts, codes, words = split_words(part)
        folded, owner = [fold(w) for w in words.to_pylist()], np.repeat(np.arange(len(part)), counts)
        hits = np.flatnonzero(np.array([lexicon.word_weight(w) for w in folded])[codes]) if len(codes) else []
        for i in hits:
            for j in (i - 1, i):
                if 0 <= j and j + 1 < len(codes) and owner[j] == owner[j + 1]:
                    around.setdefault((folded[codes[j]], folded[codes[j + 1]]), set()).add(start + int(owner[i]))
    harmless = {p for p, d in around.items() if len(d) >= least_docs and y[list(d)].mean() < 0.05}
    lexicon = ToxicLexicon(odds, harmless)
    x = np.column_stack([np.ones(len(y)), np.concatenate([lexicon.features(part) for _, part in slices(strings)])])
    w = np.zeros(3)
    for _ in range(30):  # ridge logistic regression by Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return ToxicLexicon(odds, harmless, tuple(map(float, w)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> ToxicLexicon:
    """Learn a lexicon from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    The sample is small enough for one task, which does the fitting. ``labels`` holds ``doc_id`` and ``toxic``; rows where either is null are left out.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    rows = bounded_sample(texts(docs), known, max_rows).select("doc_id", "text", "toxic", F.lit(0).alias("all"))

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
        lexicon = learn_lexicon(sample["text"].combine_chunks(), [t == 1 for t in sample["toxic"].to_pylist()])
        return pa.table({"lexicon": [pickle.dumps((lexicon.weights, lexicon.harmless, lexicon.curve))]})

    found = rows.groupBy("all").applyInArrow(fit, "lexicon binary").first()
    return ToxicLexicon(*pickle.loads(found["lexicon"])) if found else ToxicLexicon({})


def toxicity(text: Column | str, lexicon: ToxicLexicon) -> Column:
    """Score of a text column between 0 and 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(strings: pa.Array) -> pa.Array:
        return pa.array(lexicon.score(strings.fill_null("")))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row.

    A quarter of all ids is held out: its labels are never learned from. Null and empty texts
    get the lowest score, and texts may be of any length. Repeated rows are scored each on
    their own; of a repeated id, every text counts with each of its labels. Rows without an id
    are scored and never held out. Labels without an id or a value are left out, and without
    both kinds of labels all texts score the same. Other columns are not used.
    """
    held_out = crc_mod("doc_id", 4) == 2
    lexicon = fit_toxicity(docs, labels.where(~held_out))
    scored = texts(docs).select("doc_id", held_out.alias("held_out"), toxicity("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
