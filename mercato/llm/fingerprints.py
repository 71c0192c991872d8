"""Digests of documents that differ little where the texts do.

A text's bytes are read as triplets with gaps between them, so a triplet spans
parts of two words and says more about the wording than about the language.
Hashed triplets are counted in BUCKETS buckets.  The digest holds the text's
length on a logarithmic scale and, for every bucket, the quarter of all buckets
that its count falls into.  Two digests are compared without the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Places of a triplet's second and third byte after its first.
SECOND, THIRD = 3, 7
BUCKETS = 256
MULTIPLIER = np.uint32(2654435761)
#: Bytes read at a time, so a very long text needs little memory.
BYTES_AT_ONCE = 1 << 20
#: Steps of the length scale for each doubling.
LENGTH_STEPS = 6
#: A different length counts up to so many steps, each as much as LENGTH_WEIGHT steps of a bucket.
MOST_LENGTH_STEPS, LENGTH_WEIGHT = 12, 8
MOST_DIFFERENT = 3 * BUCKETS + MOST_LENGTH_STEPS * LENGTH_WEIGHT


def triplet_counts(data: bytes) -> np.ndarray:
    """How many triplets of ``data`` fall into each bucket; one starts at every byte, with zero bytes after the end."""
    counts = np.zeros(BUCKETS, np.int64)
    for first in range(0, len(data), BYTES_AT_ONCE):
        part = data[first : first + BYTES_AT_ONCE + THIRD]
        values = np.frombuffer(part + bytes(THIRD), np.uint8).astype(np.uint32)
        n = min(BYTES_AT_ONCE, len(data) - first)
        triplets = values[:n] | values[SECOND : SECOND + n] << np.uint32(8) | values[THIRD : THIRD + n] << np.uint32(16)
        counts += np.bincount((triplets * MULTIPLIER) >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    return counts


def digest(text: str) -> str:
    """The digest of a text in hexadecimal: one byte for the length, then two bits for each bucket."""
    data = text.encode("utf-8", "replace")
    counts = triplet_counts(data)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = (counts[:, None] > quartiles).sum(axis=1).reshape(-1, 4)
    packed = (quarters << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8)
    length = min(255, round(LENGTH_STEPS * math.log2(1 + len(data))))
    return f"{length:02x}{packed.tobytes().hex()}"


def unpacked(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and quarters of digests, one row each."""
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), 1 + BUCKETS // 4)
    quarters = raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3
    return raw[:, 0].astype(np.int16), quarters.reshape(len(digests), BUCKETS).astype(np.int8)


@F.pandas_udf(StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The digest of each text of a string column; a NULL counts as an empty text."""
    for texts in batches:
        yield pd.Series([digest(text or "") for text in texts], dtype="object")


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    found = np.full(len(a), np.nan)
    both = (a.notna() & b.notna()).to_numpy()
    if both.any():
        (a_length, a_quarters), (b_length, b_quarters) = unpacked(a[both]), unpacked(b[both])
        length = np.minimum(np.abs(a_length - b_length), MOST_LENGTH_STEPS) * LENGTH_WEIGHT
        found[both] = 1 - (np.abs(a_quarters - b_quarters).sum(axis=1, dtype=np.int64) + length) / MOST_DIFFERENT
    return pd.Series(found)


def likeness(a: Column, b: Column) -> Column:
    """How alike two digests are, from 0 to 1; 1 for equal ones, NULL if one is NULL."""
    return F.nanvl(_likeness(a, b), F.lit(None).cast("double"))


def with_fingerprint(documents: DataFrame, name: str = "fingerprint") -> DataFrame:
    """``documents`` with the digest of their column ``text`` as column ``name``, in place of one of that name.

    Every row stays.  Equal texts have equal digests; a NULL text has that of an
    empty one.  An empty table stays empty.
    """
    return documents.withColumn(name, fingerprint("text"))
