"""Byte-pair encoding and decoding with the vocabulary file of a word-level tokenizer.

In each word the neighbouring pair with the lowest merge rank is merged first. The distinct
words of a batch are merged side by side, all those with equally many symbols left at once.
Very long ones are doubly linked lists with a priority queue of their pairs instead, where
entries whose symbols have changed meanwhile are skipped. Nothing is kept between batches.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.common import group_sums, list_array, map_batches, split_words, spread, texts

#: Most symbols of a piece that is merged side by side with others.
SIDE_BY_SIDE = 32
#: Stands for the rank of a pair that is never merged.
_NEVER = np.iinfo(np.int64).max

#: Unicode white space, which is less than what ``\s`` matches in Python.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Signs that are a piece of their own after letters.
_STOPS = ".,;:!?"
#: Words of plain or accented Latin letters, whose lower case is the same in every library.
_EASY = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_STOPS}]?$"


def default_vocabulary() -> str:
    """Path of the word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file (the JSON text, not its path)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        self.pairs = {}
        for rank, (a, b) in enumerate(model["merges"]):
            merged = self.vocab[a + b]
            self.pairs[self.vocab[a] << 32 | self.vocab[b]] = rank << 32 | merged
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*self.vocab.items(), *self.added.items()]}
        self.pair_index = pd.Index(np.array([*self.pairs], np.int64))
        self.pair_ranks = np.array([*self.pairs.values(), _NEVER], np.int64)  # the last for pairs that are not there
        self.inner = np.array([self.vocab.get(s, -1) for s in byte_symbols()], np.int32)
        self.last = np.array([self.vocab.get(s + end, -1) for s in byte_symbols()], np.int32)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", _SPACE))
        self.special = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbouring symbols by rank until no known pair is left."""
        n = len(symbols)
        if n < 2:
            return symbols
        rank_of, ids = self.pairs.get, symbols
        # an entry is (rank and merged symbol, place, the pair as it was)
        queue = [(r, i, p) for i in range(n - 1) if (r := rank_of(p := ids[i] << 32 | ids[i + 1])) is not None]
        if not queue:
            return ids
        heapq.heapify(queue)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        while queue:
            merged, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or ids[i] < 0 or ids[i] << 32 | ids[j] != pair:
                continue  # one of the two has been merged since
            ids[i] = merged = merged & 0xFFFFFFFF
            ids[j] = -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (r := rank_of(p := merged << 32 | ids[k])) is not None:
                    heapq.heappush(queue, (r, i, p))
            if (h := before[i]) >= 0 and (r := rank_of(p := ids[h] << 32 | merged)) is not None:
                heapq.heappush(queue, (r, h, p))
        return [x for x in ids if x >= 0]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged symbol of each pair, as in ``pairs``."""
        return self.pair_ranks[self.pair_index.get_indexer((left.astype(np.int64) << 32 | right).ravel())].reshape(left.shape)

    def merge_all(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many pieces, which lie in a row; gives new lengths and symbols."""
        starts, done = np.cumsum(lengths) - lengths, []
        for i in np.flatnonzero(lengths > SIDE_BY_SIDE).tolist():
            own = self.merge(symbols[starts[i] : starts[i] + lengths[i]].tolist())
            done.append((np.array([i]), np.array([own], np.int32)))
        longest = int(lengths[lengths <= SIDE_BY_SIDE].max(initial=0))
        pieces, ids, ranks = np.zeros(0, np.int64), np.zeros((0, longest), np.int32), np.zeros((0, max(0, longest - 1)), np.int64)
        for n in range(longest, 1, -1):
            # those that had n symbols from the start join those that have n left
            fresh = np.flatnonzero(lengths == n)
            own = symbols[starts[fresh, None] + np.arange(n)]
            pieces, ids = np.concatenate([pieces, fresh]), np.concatenate([ids, own])
            ranks = np.concatenate([ranks, self.ranks(own[:, :-1], own[:, 1:])])
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), at]
            ended, going = np.flatnonzero(best == _NEVER), np.flatnonzero(best != _NEVER)
            done.append((pieces[ended], ids[ended]))
            pieces, ids, ranks, at = pieces[going], ids[going], ranks[going], at[going]
            ids[np.arange(len(at)), at] = best[going] & 0xFFFFFFFF
            ids = ids[np.arange(n) != at[:, None] + 1].reshape(len(at), n - 1)
            ranks = ranks[np.arange(n - 1) != at[:, None]].reshape(len(at), n - 2)
            for side in (at - 1, at):  # the pairs that the merged symbol is now part of
                row = np.flatnonzero((side >= 0) & (side < n - 2))
                ranks[row, side[row]] = self.ranks(ids[row, side[row]], ids[row, side[row] + 1])
        single = np.flatnonzero(lengths == 1)
        done += [(pieces, ids), (single, symbols[starts[single], None])]
        merged = np.zeros(len(lengths), np.int64)
        for places, own in done:
            merged[places] = own.shape[1]
        starts, out = np.cumsum(merged) - merged, np.empty(merged.sum(), np.int32)
        for places, own in done:
            out[starts[places, None] + np.arange(own.shape[1])] = own
        return merged, out

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per piece and the ids of all pieces in a row; a special string has a blank before it."""
        lengths = np.asarray(pc.binary_length(pieces)).astype(np.int64)
        data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), "")[0].as_buffer(), np.uint8)
        ends = np.cumsum(lengths)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        for i in np.flatnonzero(data[ends - lengths] == 32).tolist():
            symbols[ends[i] - lengths[i] : ends[i]] = -1
            symbols[ends[i] - 1] = self.added[pieces[i].as_py()[1:]]
        known = symbols >= 0
        return self.merge_all(symbols[known], group_sums(known, lengths))

    def _plain(self, word: str) -> list[str]:
        """Pieces of a word: letters, a digit or a run of other signs."""
        if not word.isascii():
            word = unicodedata.normalize("NFC", word)
            # letter by letter: no rule depends on a letter's neighbours
            word = "".join(map(str.lower, word)) if "\u03a3" in word else word.lower()
        else:
            word = word.lower()
        if word.isalpha():
            return [word]
        return self.pieces.findall(word)

    def _marked(self, word: str) -> list[str]:
        """Pieces of a stretch that holds special strings, each of these with a blank before it."""
        out, at = [], 0
        for m in self.special.finditer(word):
            out += [*self._plain(word[at : m.start()]), f" {m[0]}"]
            at = m.end()
        return [*out, *self._plain(word[at:])]

    def _split(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Pieces per word, and the pieces of all words in a row."""
        marked = reduce(np.logical_or, [np.asarray(pc.match_substring(words, s)) for s in self.added], np.zeros(len(words), bool))
        easy = np.asarray(pc.match_substring_regex(words, _EASY)) & ~marked
        lower = pc.utf8_lower(words.filter(pa.array(easy)))
        letters = pc.utf8_rtrim(lower, _STOPS)
        stopped = np.asarray(pc.binary_length(lower)) > np.asarray(pc.binary_length(letters))
        stops = pc.utf8_slice_codeunits(lower.filter(pa.array(stopped)), -1)
        other = zip(words.filter(pa.array(~easy)).to_pylist(), marked[~easy].tolist())
        other = [self._marked(w) if special else self._plain(w) for w, special in other]
        counts = np.ones(len(words), np.int64)
        counts[easy] += stopped
        counts[~easy] = np.fromiter(map(len, other), np.int64, len(other))
        # where the pieces of each kind stand, as all words are in one row again
        starts = np.cumsum(counts) - counts
        first, last = starts[easy], starts[easy][stopped] + 1
        order = np.empty(counts.sum(), np.int64)
        order[first] = np.arange(len(first))
        order[last] = np.arange(len(last)) + len(first)
        order[np.repeat(~easy, counts)] = np.arange(len(first) + len(last), len(order))
        pieces = pa.concat_arrays([letters, stops, pa.array([p for own in other for p in own], pa.string())])
        return counts, pieces.dictionary_encode(), order

    def encode_all(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per text, and the token ids of all texts in a row."""
        counts, codes, words = split_words(strings)
        parts, pieces, order = self._split(words)
        sizes, ids = spread(*self._encode_pieces(pieces.dictionary), np.asarray(pieces.indices)[order])
        sizes, ids = spread(group_sums(sizes, parts), ids, codes)
        return group_sums(sizes, counts), ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text as 32-bit integers."""
        return self.encode_all(pa.array([text]))[1]

    def decode(self, ids) -> str:
        """Vocabulary strings of the ids, one blank between two; unknown ids are left out."""
        strings = self.strings
        return " ".join([strings[i] for i in ids if i in strings])


_LOADED: dict[int, WordBpe] = {}


def loaded(definition: str) -> WordBpe:
    """The encoder for a vocabulary, built once in each worker process."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(definition)
    return _LOADED[key]


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text, read where the job starts and sent along with its tasks."""
    with open(path or default_vocabulary(), encoding="utf-8") as f:
        return f.read()


def encode_documents(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every row; null and empty texts have no ids.

    Repeated rows are encoded each on their own. ``vocabulary`` is a file path and
    defaults to the word-level file in ``TOKENIZER_DIR``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = loaded(shared.value)
        return pa.record_batch([batch.column(0), list_array(*bpe.encode_all(batch.column(1)))], ["doc_id", "ids"])

    source = texts(docs, id_col, text_col)
    return map_batches(source, encode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: the text that the ids stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe, ids = loaded(shared.value), batch.column(1)
        flat, counts = ids.flatten().to_pylist(), pc.fill_null(pc.list_value_length(ids), 0).to_pylist()
        ends = [*accumulate(counts)]
        strings = [bpe.decode(flat[e - n : e]) for e, n in zip(ends, counts)]
        return pa.record_batch([batch.column(0), ids, pa.array(strings, pa.string())], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(encoded.select("doc_id", "ids"), decode, f"doc_id {kind}, ids array<int>, decoded string")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; its token count and digests of ids and decoded text."""
    done = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
