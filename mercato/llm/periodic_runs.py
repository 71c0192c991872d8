"""Passages that repeat the same words over and over, found in a grammar of the texts.

Re-Pair replaces frequent pairs of neighbouring words by new symbols, again and
again, so a passage that repeats is soon a few symbols.  Every run lies across
the middle of some symbol, or across a border between symbols that are left at
the end.  So runs are looked for only there, once for each symbol, and moved to
all places that the symbol was put in.  Pieces of one run are then merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and repeats its period at least so often.
SHORTEST, FEWEST_PERIODS = 24, 3
#: Around each place within a run, one of the two windows of so many words also stands a period before or after.
WINDOW = SHORTEST // FEWEST_PERIODS
#: Words read together, and possible runs measured together.
WORDS_AT_ONCE = 400_000
CANDIDATES_AT_ONCE = 500_000
#: Two prime moduli and multipliers of the hashes by which stretches of words are compared.
MODULI = ((2_147_483_647, 1_000_003_919), (2_147_483_629, 777_767_777))


class Symbols(NamedTuple):
    """Symbols of a grammar: where each stands in the words, the place of its middle and its end, by place."""

    number: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def repaired(words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Replace pairs until none occurs twice: all symbols made on the way, and where the last ones start.

    Each round takes every pair that is more frequent than the pairs it overlaps.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words) + 1)
    unused = int(symbols.max(initial=0)) + 1
    made = [Symbols(*[np.zeros(0, np.int64)] * 4)]
    while len(symbols) > 1:
        pairs, kind, counts = np.unique(symbols[:-1] * unused + symbols[1:], return_inverse=True, return_counts=True)
        if counts.max() < 2:
            break
        rank = np.empty(len(pairs), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(pairs))
        place = np.where(counts[kind] > 1, rank[kind], -1)
        edge = np.concatenate([[-1], place, [-1]])
        same = place == edge[:-2]  # x x x: every other pair of the row
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(place))))
        free = (np.arange(len(place)) - first) % 2 == 0
        taken = np.flatnonzero((place >= 0) & free & (same | (place > edge[:-2])) & (place >= edge[2:]))
        new, number = np.unique(kind[taken], return_inverse=True)
        made.append(Symbols(unused + number, starts[taken], starts[taken + 1], starts[taken + 2]))
        symbols[taken] = unused + number
        unused += len(new)
        symbols, starts = np.delete(symbols, taken + 1), np.delete(starts, taken + 1)
    return Symbols(*map(np.concatenate, zip(*made))), starts[1:-1]


class Stretches:
    """Compares stretches of words by hashes."""

    def __init__(self, words: np.ndarray) -> None:
        self.hashes = []
        for modulus, base in MODULI:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * pow(base, len(powers), modulus) % modulus])
            spread = (words + 1) * 1_103_515_245 % modulus
            sums = np.concatenate([[0], np.cumsum(spread * powers[: len(words)] % modulus)]) % modulus
            self.hashes.append((modulus, powers, sums))

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``a`` on equal those from ``b`` on, where a <= b."""
        same = np.ones(len(a), bool)
        for modulus, powers, sums in self.hashes:
            first, second = (sums[a + size] - sums[a]) % modulus, (sums[b + size] - sums[b]) % modulus
            same &= first * powers[b - a] % modulus == second
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from ``a`` and ``b`` on (or before them) are the same, ``most`` at most."""
        low, high = np.zeros_like(most), most
        while (low < high).any():
            size = (low + high + 1) // 2
            back = size if backwards else 0
            same = self.equal(a - back, b - back, size)
            low, high = np.where(same, size, low), np.where(same, high, size - 1)
        return low


class Windows:
    """Places of equal windows of WINDOW words."""

    def __init__(self, words: np.ndarray) -> None:
        numbers = words
        for width in (1, 2, 4):  # numbers of windows of 2, 4 and 8 words
            pairs = numbers[:-width] * (int(numbers.max(initial=0)) + 1) + numbers[width:]
            numbers = np.unique(pairs, return_inverse=True)[1]
        self.number, self.size = numbers, len(words) + 1
        self.sorted = np.sort(numbers * self.size + np.arange(len(numbers)))

    def others(self, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place, in sorted order, of windows equal to the one at ``at`` that start from low to high."""
        key = self.number[at] * self.size
        return np.searchsorted(self.sorted, key + low), np.searchsorted(self.sorted, key + high, side="right")


def runs_around(
    places: np.ndarray, low: np.ndarray, high: np.ndarray, windows: Windows, stretches: Stretches
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs across each of ``places`` within the words from low to high: number of the place, start, end, period."""
    number = np.tile(np.arange(len(places)), 2)
    at = np.concatenate([places, places - WINDOW])
    inside = (at >= low[number]) & (at + WINDOW <= high[number])
    number, at = number[inside], at[inside]
    longest = (high - low)[number] // FEWEST_PERIODS
    first, last = windows.others(
        at, np.maximum(at - longest, low[number]), np.minimum(at + longest, high[number] - WINDOW)
    )
    repeated = last - first > 1
    number, at, first, last = number[repeated], at[repeated], first[repeated], last[repeated]
    reach = np.cumsum(last - first)
    begin = 0
    while begin < len(number):
        done = reach[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(reach, done + CANDIDATES_AT_ONCE, side="right")))
        sizes = (last - first)[begin:end]
        owner = np.repeat(np.arange(begin, end), sizes)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        other = windows.sorted[first[owner] + nth] % windows.size
        apart = other != at[owner]
        owner, other = owner[apart], other[apart]
        a, b = np.minimum(other, at[owner]), np.maximum(other, at[owner])
        ahead = stretches.common(a, b, high[number[owner]] - b)
        before = stretches.common(a, b, a - low[number[owner]], backwards=True)
        size = before + ahead + b - a
        long = size >= np.maximum(SHORTEST, FEWEST_PERIODS * (b - a))
        yield number[owner][long], (a - before)[long], (b + ahead)[long], (b - a)[long]
        begin = end


def merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Runs as rows of start, end and period: without pieces of longer ones, each with its smallest period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (int(end.max(initial=0)) + 1) + end)
    whole = np.diff(reach, prepend=-1) > 0
    rows = np.stack([start[whole], end[whole], period[whole]], axis=1)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    return rows[np.diff(rows[:, 0] * (reach[-1:].sum() + 1) + rows[:, 1], prepend=-1) != 0]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs in texts given as word numbers, one after the other, as rows of start, end and period.

    ``bounds`` has the start of each text and the end of the last.  Texts that
    have no window of WINDOW words twice have no run and are left out.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(words) < SHORTEST:
        return np.zeros((0, 3), np.int64)
    windows = Windows(words)
    place = windows.sorted % windows.size
    twice = (np.diff(windows.sorted // windows.size) == 0) & (text[place[1:]] == text[place[:-1]])
    held = np.isin(text, np.unique(text[place[1:][twice]]))
    if not held.any():
        return np.zeros((0, 3), np.int64)
    # A number of its own before each text keeps pairs and windows from reaching into the next one.
    origin = np.flatnonzero(held)
    chosen, first = np.unique(text[origin], return_index=True)
    origin = np.insert(origin, first, -1)
    own = np.where(origin < 0, int(words.max()) + np.cumsum(origin < 0), words[origin])
    separators = np.flatnonzero(origin < 0)
    text_start, text_end = separators + 1, np.append(separators[1:], len(own))

    made, borders = repaired(own)
    stretches, windows = Stretches(own), Windows(own)
    by_number = np.argsort(made.number, kind="stable")
    made = Symbols(*(column[by_number] for column in made))
    lead = np.flatnonzero(np.diff(made.number, prepend=-1))  # each symbol once
    uses = np.diff(np.append(lead, len(made.number)))
    long = made.end[lead] - made.start[lead] >= SHORTEST
    lead, uses = lead[long], uses[long]
    found = []
    for number, start, end, period in runs_around(made.middle[lead], made.start[lead], made.end[lead], windows, stretches):
        times = uses[number]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        moved = made.start[np.repeat(lead[number], times) + nth] - np.repeat(made.start[lead[number]], times)
        found.append(merged(np.repeat(start, times) + moved, np.repeat(end, times) + moved, np.repeat(period, times)))
    owner = np.searchsorted(separators, borders, side="right") - 1
    for _, start, end, period in runs_around(borders, text_start[owner], text_end[owner], windows, stretches):
        found.append(merged(start, end, period))
    runs = merged(*np.concatenate([np.zeros((0, 3), np.int64), *found]).T)
    return np.stack([origin[runs[:, 0]], origin[runs[:, 1] - 1] + 1, runs[:, 2]], axis=1)


WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def described(words: list[bytes], runs: np.ndarray) -> dict:
    """The runs of one text, the strongest of them, and the text without the repetitions."""
    rows = [{"start": s, "length": e - s, "period": p} for s, e, p in runs.tolist()]
    strongest = min(rows, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default=None)
    kept = np.ones(len(words), bool)
    for start, end, period in runs.tolist():
        kept[start + period : end] = False
    collapsed = b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])
    return {"runs": rows, "strongest": strongest, "collapsed": collapsed.decode("utf-8", "replace")}


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Every document's runs: doc_id, runs (start, length, period), strongest, collapsed.

    A run is a stretch of at least SHORTEST words that repeats its first
    ``period`` words at least FEWEST_PERIODS times, the last time perhaps in
    part, and can't be extended.  Words are separated by ASCII white space and
    numbered from 0.  ``strongest`` repeats its period most often; of equals, the
    first, then that of the smaller period.  ``collapsed`` is the text with each
    run cut to its first period, words joined by one space.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A NULL text has no
    words.  Repeated rows stay repeated.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.encode("utf-8", "replace").split() for text in batch["text"].to_pylist()]
            begin = n_words = 0
            for i, words in enumerate(texts, 1):
                n_words += len(words)
                if n_words >= WORDS_AT_ONCE or i == len(texts):
                    yield searched(batch["doc_id"].slice(begin, i - begin), texts[begin:i])
                    begin, n_words = i, 0

    def searched(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        bounds = np.cumsum([0, *map(len, texts)])
        numbers: dict[bytes, int] = {}
        words = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in words), np.int64, bounds[-1])
        runs = find_runs(words, bounds)
        places = np.searchsorted(runs[:, 0], bounds)
        rows = []
        for words, start, a, b in zip(texts, bounds, places, places[1:]):
            rows.append(described(words, runs[a:b] - [start, start, 0]))
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.RecordBatch.from_arrays([
            ids, pa.array([r["runs"] for r in rows], pa.list_(run)), pa.array([r["strongest"] for r in rows], run),
            pa.array([r["collapsed"] for r in rows], pa.string()),
        ], ["doc_id", "runs", "strongest", "collapsed"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(search, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string")
