"""Document fingerprints as homomorphic multiset hashes.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo a power of two. So the order of the
paragraphs doesn't matter, and adding or removing one only adds or subtracts
its vector. A vector has two parts: eight 64-bit numbers from a cryptographic
hash, which make fingerprints of different contents differ, and 128 16-bit
counters to which each run of three words adds plus or minus one, which makes
fingerprints of similar contents point the same way.

Defined results: a NULL text counts as empty; empty paragraphs add nothing, so
an empty text has the fingerprint of all zeros; equal texts have equal
fingerprints wherever and however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE, COUNTERS, RUN = 8, 128, 3
HASH_BYTES = WIDE * 8


def paragraph_sums(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of the sum of a text's paragraph vectors."""
    paragraphs = [p for p in (text or "").split("\n") if p]
    if not paragraphs:
        return np.zeros(WIDE, np.uint64), np.zeros(COUNTERS, np.int16)
    digests = b"".join(blake2b(p.encode("utf-8", "surrogatepass"), digest_size=HASH_BYTES).digest() for p in paragraphs)
    wide = np.frombuffer(digests, np.uint64).reshape(-1, WIDE).sum(axis=0, dtype=np.uint64)

    words = [p.split() for p in paragraphs]
    flat = np.array([*chain.from_iterable(words)], dtype=object)
    if not len(flat):
        return wide, np.zeros(COUNTERS, np.int16)
    hashed = hash_array(flat, categorize=False)
    of = np.repeat(np.arange(len(words)), [len(w) for w in words])
    runs = hashed.copy()
    for k in range(1, RUN):
        later = np.zeros_like(hashed)
        later[:-k] = hashed[k:] * (of[k:] == of[:-k])  # a run ends with its paragraph
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + later
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    signs = 1 - 2 * (runs >> np.uint64(63)).astype(np.int64)
    counters = np.bincount((runs >> np.uint64(40)) % np.uint64(COUNTERS), signs, COUNTERS)
    return wide, counters.astype(np.int64).astype(np.int16)


def combine(fingerprint: str, other: str, sign: int = 1) -> str:
    """The fingerprint after inserting (1) or deleting (-1) the paragraphs of ``other``."""
    (a, b), (c, d) = (_parts([x]) for x in (fingerprint, other))
    return _text(a[0] + c[0] if sign > 0 else a[0] - c[0], b[0] + d[0] if sign > 0 else b[0] - d[0])


def _text(wide: np.ndarray, counters: np.ndarray) -> str:
    return (wide.astype("<u8").tobytes() + counters.astype("<i2").tobytes()).hex()


def _parts(fingerprints: Iterator[str]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(-1, HASH_BYTES + 2 * COUNTERS)
    return (np.ascontiguousarray(data[:, :HASH_BYTES]).view("<u8"), np.ascontiguousarray(data[:, HASH_BYTES:]).view("<i2"))


def fingerprint_text(text: str | None) -> str:
    """The fingerprint of one text as hexadecimal digits."""
    return _text(*paragraph_sums(text))


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Column of the fingerprints of a text column."""
    return pd.Series([fingerprint_text(text) for text in texts], dtype=object)


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns: 1 for equal ones, otherwise the
    cosine of their counters, 0 at least."""
    if not len(left):
        return pd.Series([], dtype="float64")
    a, b = (_parts(side)[1].astype(np.float64) for side in (left, right))
    sizes = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = np.clip((a * b).sum(axis=1) / np.maximum(sizes, 1e-9), 0.0, 1.0)
    return pd.Series(np.where(left.to_numpy() == right.to_numpy(), 1.0, cosine))
