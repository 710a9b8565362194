"""Words of many texts at once, as numbers: numpy and Arrow split the joined
bytes, so no Python object is made for a word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text split at once, in bytes; it bounds the memory of the arrays made from it.
SLICE_BYTES = 8 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def byte_table(chars: bytes) -> np.ndarray:
    """Which byte values are among ``chars``."""
    return np.isin(np.arange(256), list(chars))


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` with A-Z in lower case and a line end between texts (NULL: empty), and where each starts."""
    texts = texts.fill_null("")
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    return _LOWER[np.frombuffer(joined[0].as_buffer(), np.uint8)], np.cumsum(sizes) - sizes


def word_slices(data: np.ndarray, between: np.ndarray, cut: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """The words of ``data``, which ``between`` bytes separate, slice by slice: where each begins,
    its number in the slice's vocabulary, and the vocabulary. Slices end at ``cut`` bytes only."""
    start = 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data) and not cut[data[end]]:
            end += 1
        part = data[start:end]
        inside = ~between[part]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        begins, sizes = edges[::2], edges[1::2] - edges[::2]
        if len(begins):
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            words = pa.LargeStringArray.from_buffers(
                len(sizes), pa.py_buffer(offsets), pa.py_buffer(part[inside])).dictionary_encode()
            yield begins + start, words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.string())
        start = end
