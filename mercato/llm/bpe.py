"""Byte-pair encoding and decoding with a tokenizer file that marks word ends.

A word's symbols are merged in order of rank.  The ranks of adjacent pairs are
the leaves of a segment tree of minima, so its root is the leftmost pair of
lowest rank, and a merge updates three leaves in logarithmic time; a word of n
letters takes O(n log n) however long it is.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.batches import in_small_batches

#: Words as the vocabulary expects them: contractions, letters, single digits, other marks.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Results that a worker remembers at a time, and the longest word among them.
REMEMBERED, REMEMBERED_LETTERS = 200_000, 60
#: Children of a tree node, and the value of a leaf whose pair doesn't merge.
FAN, NO_PAIR = 32, 1 << 62
UNMERGED = (NO_PAIR, -1)


class Remembered(dict):
    """Results of a function of a string; all are forgotten once there are too many."""

    def __init__(self, function: Callable[[str], Sequence[int]]) -> None:
        self.function = function

    def __missing__(self, key: str) -> Sequence[int]:
        value = self.function(key)
        if len(key) <= REMEMBERED_LETTERS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def merge_in_node(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """merge_pairs() for a word whose pairs fit one node: the node's ranks are the whole tree."""
    pairs = [merges.get(pair, UNMERGED) for pair in zip(symbols, symbols[1:])]
    while pairs and (least := min(pairs)) is not UNMERGED:
        i = pairs.index(least)
        symbols[i : i + 2] = [least[1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = merges.get((symbols[i], symbols[i + 1]), UNMERGED)
        if i:
            pairs[i - 1] = merges.get((symbols[i - 1], symbols[i]), UNMERGED)
    return symbols


def merge_pairs(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge adjacent ``symbols``, lowest rank first and leftmost among equals, until no pair is left.

    ``merges`` has the rank and the merged symbol of each pair that merges.  The
    tree's nodes have FAN children each; ``levels[0]`` holds the leaves, one for
    each pair, as rank and position in one number.
    """
    count = len(symbols)
    if count <= FAN:
        return merge_in_node(symbols, merges)
    shift = count.bit_length()
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    found = map(merges.get, zip(symbols, symbols[1:]))
    levels = [[NO_PAIR if pair is None else pair[0] << shift | i for i, pair in enumerate(found)]]
    while len(levels[-1]) > FAN:
        below = levels[-1]
        levels.append([min(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    leaves, top, inner = levels[0], levels[-1], levels[1:]
    while top and (least := min(top)) != NO_PAIR:
        i = least & ((1 << shift) - 1)
        gone = after[i]
        symbols[i] = merges[symbols[i], symbols[gone]][1]
        symbols[gone] = -1
        following = after[i] = after[gone]
        preceding = before[i]
        leaves[i] = NO_PAIR
        changed = [i]
        if gone < count - 1:
            leaves[gone] = NO_PAIR
            changed.append(gone)
        if following < count:
            before[following] = i
            if pair := merges.get((symbols[i], symbols[following])):
                leaves[i] = pair[0] << shift | i
        if preceding >= 0:
            pair = merges.get((symbols[preceding], symbols[i]))
            leaves[preceding] = pair[0] << shift | preceding if pair else NO_PAIR
            changed.append(preceding)
        below = leaves
        for level in inner:
            changed = {leaf // FAN for leaf in changed}
            for node in changed:
                level[node] = min(below[node * FAN : node * FAN + FAN])
            below = level
    return [s for s in symbols if s >= 0]


class WordTokenizer:
    """Encodes and decodes text by a tokenizer definition in JSON."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        letters = byte_letters()
        self.inner = [vocabulary[letter] for letter in letters]
        self.last = [vocabulary[letter + model["end_of_word_suffix"]] for letter in letters]
        self.merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(model["merges"])
        }
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {i: token for token, i in (vocabulary | self.special).items()}
        self.words = regex.compile(WORD_PATTERN)
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.of_word = Remembered(self._word)
        self.of_chunk = Remembered(self._chunk)

    def _word(self, word: str) -> Sequence[int]:
        data = word.encode()
        return tuple(merge_pairs([*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]], self.merges))

    def _chunk(self, chunk: str) -> Sequence[int]:
        if chunk.isalpha():
            return self.of_word[chunk]
        return tuple(chain.from_iterable(map(self.of_word.__getitem__, self.words.findall(chunk))))

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; the names of special tokens in it become those tokens."""
        ids: list[int] = []
        for part in self.splitter.split(text) if self.special else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Letters are lowered one by one: a capital sigma has no special form at a word's end.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # No word spans white space.  str.split() would also split at the separators U+001C to U+001F.
            chunks = WHITE_SPACE.split(plain) if SEPARATORS.search(plain) else plain.split()
            ids.extend(chain.from_iterable(map(self.of_chunk.__getitem__, chunks)))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' text, joined by single spaces; word-end marks stay, as the vocabulary has no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_columns(documents: DataFrame, text: Column, definition: str) -> tuple[Column, Callable[[str], Column]]:
    """The token ids of ``text``, and a function from a column of ids to the decoded text.

    ``definition`` is the JSON text of a tokenizer file, sent once to every worker.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    made: list[WordTokenizer] = []

    def tokenizer() -> WordTokenizer:
        if not made:
            made.append(WordTokenizer(shared.value))
        return made[0]

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = tokenizer()
        for texts in batches:
            yield pd.Series([np.array(own.encode(t), np.int32) for t in texts], dtype=object)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = tokenizer()
        for ids in batches:
            yield pd.Series([own.decode(i) for i in ids], dtype=object)

    return encode(text), decode


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Token ids and decoded text of every document: doc_id, ids array<int>, decoded string.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Whole texts are
    encoded; a NULL or empty text has no ids and decodes to the empty string.
    Repeated rows stay repeated.
    """
    ids, decode = tokenizer_columns(documents, F.coalesce("text", F.lit("")), definition)
    return in_small_batches(documents).select("doc_id", ids.alias("ids")).select("doc_id", "ids", decode("ids").alias("decoded"))
