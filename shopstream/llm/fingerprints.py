"""Compact document fingerprints whose agreement estimates textual overlap.

One-permutation MinHash: each shingle of words is hashed once, its hash picks
one of the bins, and each bin keeps its smallest hash. An empty bin borrows from
a filled one that a fixed random order of its own picks (optimal densification),
so two texts borrow alike. Each bin's hash is multiplied by a number of the bin's
own, which keeps borrowed values apart, and only a few bits of it are stored. These agree by
chance now and then, which the estimate takes out.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.batches import map_texts

BINS = 256
STORED_BITS = 4  # one hexadecimal digit a bin
SHINGLE_WORDS = 5

_ORDERS = np.stack([np.random.default_rng(b).permutation(BINS) for b in range(BINS)])
_FACTORS = np.random.default_rng(BINS).integers(0, 1 << 63, BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 8)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``words`` words; of all words together if there are fewer.

    A-Z are lowered and words are split at ASCII white space.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    digest = xxhash.xxh64_intdigest
    each = np.array([digest(t) for t in tokens], dtype=np.uint64)
    width = min(words, len(each))
    if not width:
        return each
    runs = np.zeros(len(each) - width + 1, dtype=np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + each[i:i + len(runs)]
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return runs ^ (runs >> np.uint64(29))


def fingerprint(text: str | None) -> str:
    """One hexadecimal digit for each bin; an empty string for a text without words."""
    hashes = np.sort(shingle_hashes(text))
    if not len(hashes):
        return ""
    first = np.searchsorted(hashes, _EDGES)
    filled = np.diff(np.append(first, len(hashes))) > 0
    least = hashes[np.minimum(first, len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        orders = _ORDERS[empty]
        lender = orders[np.arange(len(empty)), filled[orders].argmax(axis=1)]
        least[empty] = least[lender]
    low = (least * _FACTORS >> np.uint64(64 - STORED_BITS)).astype(np.uint8)
    return (low[0::2] << 4 | low[1::2]).tobytes().hex()


def add_fingerprints(docs: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns and a fingerprint for each text column, named as ``texts`` says."""
    return map_texts(docs, lambda *columns: [[fingerprint(t) for t in c] for c in columns],
                     [T.StructField(name, T.StringType()) for name in texts], keep,
                     texts=list(texts.values()))


def likeness(left: str, right: str) -> Column:
    """Estimated share of shingles that two texts have in common, from their fingerprints.

    1 for two texts without words, 0 for one without and one with words.
    """
    @F.pandas_udf("double")
    def estimate(a, b):
        out = np.zeros(len(a))
        full = np.flatnonzero((a.str.len() == BINS) & (b.str.len() == BINS))
        if len(full):
            rows = [np.frombuffer("".join(c.iloc[full]).encode(), np.uint8).reshape(-1, BINS)
                    for c in (a, b)]
            chance = 2.0 ** -STORED_BITS
            out[full] = ((rows[0] == rows[1]).mean(axis=1) - chance) / (1 - chance)
        out[np.flatnonzero((a == "") & (b == ""))] = 1
        return a.__class__(np.clip(out, 0, 1))

    return estimate(left, right)
