"""Document fingerprints that follow the edit distance: Order MinHash.

A text's k-mers are numbered by occurrence, so that repeats count.  For each slot
of the fingerprint the k-mers with the smallest hashes are selected, put back into
the order in which they stand in the text, and hashed as one tuple.  Two texts
agree in a slot only if they share the k-mers and their order, which moving
passages around changes while a plain MinHash wouldn't notice.

One hash per k-mer serves all slots: each slot starts at its own point of the
hash range and takes the k-mers that follow, wrapping round at the end.  So every
slot has a full tuple, in short texts too, where neighbouring slots share k-mers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

K = 8          # code points per k-mer; a power of two
SLOTS = 128    # a power of two
PER_SLOT = 2   # k-mers per tuple
DIGITS = 4     # hex digits per slot
ODD = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier with well-mixed bits


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches the high bits."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    return (x ^ (x >> np.uint64(29))) * ODD


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text: ``SLOTS`` groups of ``DIGITS`` hex digits.

    A text shorter than a k-mer is a single k-mer.  The fingerprint of a null or
    empty text is all zeros.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return "0" * DIGITS * SLOTS
    grams, width = mix(codes + np.uint64(1)), 1
    while width < K and len(grams) > width:
        grams = mix(grams[:-width] * ODD + grams[width:])
        width *= 2
    places = np.uint64(len(grams).bit_length())
    at = np.arange(len(grams), dtype=np.uint64)
    # sort by k-mer, then place: the run index is the occurrence number
    ordered = np.sort((grams >> places << places) | at)
    kmers, at = ordered >> places, ordered & ((np.uint64(1) << places) - np.uint64(1))
    index = np.arange(len(kmers))
    fresh = np.concatenate(([True], kmers[1:] != kmers[:-1]))
    occurrence = index - np.maximum.accumulate(np.where(fresh, index, 0))
    ranks = np.sort((mix(kmers + occurrence.astype(np.uint64) * ODD) >> places << places) | at)
    slot_bits = np.uint64(64 - SLOTS.bit_length() + 1)
    starts = np.searchsorted(ranks, np.arange(SLOTS, dtype=np.uint64) << slot_bits)
    chosen = (starts[:, None] + np.arange(min(PER_SLOT, len(ranks)))) % len(ranks)
    in_order = np.sort(ranks[chosen] & ((np.uint64(1) << places) - np.uint64(1)), axis=1)
    values = np.zeros((SLOTS, PER_SLOT), np.uint64)
    values[:, :in_order.shape[1]] = grams[in_order.astype(np.int64)]
    tuples = np.zeros(SLOTS, np.uint64)
    for k in range(PER_SLOT):
        tuples = mix(tuples * ODD + values[:, k] + np.uint64(k + 1))
    tuples = tuples >> np.uint64(64 - 4 * DIGITS) | np.uint64(1)
    return tuples.astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of the slots in which two fingerprints agree."""
    return sum(a[i:i + DIGITS] == b[i:i + DIGITS] for i in range(0, len(a), DIGITS)) / SLOTS


@F.pandas_udf(StringType())
def order_minhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column function: the fingerprint of each text."""
    for batch in texts:
        yield batch.map(fingerprint)
